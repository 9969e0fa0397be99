-- Accepted rows, late rows (UTC arrival date more than one day after the sale date) and last ingest_seq per sale date.
SELECT sale_date, count(*) AS accepted,
       count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) - sale_date > 1) AS late,
       max(ingest_seq) AS last_seq
FROM {stream_ingest_feed} GROUP BY sale_date
