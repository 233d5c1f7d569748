-- Time between the log records of each finished run, by component and step; {log_records}
-- stands for the parsed log table.
WITH records AS ({log_records}),
placed AS (
  SELECT *, message IN ('ETL Job Completed', 'ETL Job Completed Successfully', 'ETL Job Failed',
                        'Job skipped - no data') AS ends,
         count(*) FILTER (message = 'ETL Job Starting') OVER (
           PARTITION BY log_file ORDER BY "timestamp", byte_offset ROWS UNBOUNDED PRECEDING) AS run
  FROM records WHERE is_json AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER w AS n, lead("timestamp") OVER w AS next_at
  FROM placed WHERE run > 0 WINDOW w AS (PARTITION BY log_file, run ORDER BY "timestamp", byte_offset)
), bounded AS (
  SELECT *, min(n) FILTER (ends) OVER (PARTITION BY log_file, run) AS last_n,
         first(component) OVER (PARTITION BY log_file, run ORDER BY n) AS run_component
  FROM numbered
), steps AS (
  SELECT run_component AS component, regexp_replace(message, '[0-9]+', '#', 'g') AS step,
         epoch_us(next_at) - epoch_us("timestamp") AS micros
  FROM bounded WHERE n < last_n
)
SELECT component, step, count(*) AS step_count, sum(micros) / 1e6 AS total_seconds,
       avg(micros) / 1e6 AS avg_seconds, max(micros) / 1e6 AS max_seconds,
       sum(micros) * 100.0 / nullif(sum(sum(micros)) OVER (PARTITION BY component), 0) AS share_pct
FROM steps GROUP BY component, step
