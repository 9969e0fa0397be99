-- Failed runs with the first line of the error and its length.
SELECT run_id, run_date, records_processed, split_part(error_message, chr(10), 1) AS error_head,
       CAST(length(error_message) AS INTEGER) AS error_chars
FROM etl_run_log WHERE status = 'FAILED'
