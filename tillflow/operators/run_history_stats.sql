-- Runs, rows and durations per UTC day and status.
SELECT CAST(timezone('UTC', run_date) AS DATE) AS run_day, status, count(*) AS runs,
       CAST(sum(records_processed) AS BIGINT) AS records_processed, CAST(sum(records_inserted) AS BIGINT) AS records_inserted,
       avg(duration_seconds) AS avg_duration_seconds, max(duration_seconds) AS max_duration_seconds
FROM etl_run_log GROUP BY 1, 2
