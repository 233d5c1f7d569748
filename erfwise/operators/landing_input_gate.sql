-- Non-empty files under landing/sync_raw/ and whether there is at least one; fails when
-- nothing is listed under the prefix.
WITH c AS (
  SELECT count(*) FILTER (WHERE starts_with(path, 'landing/sync_raw/')) AS listed,
         count(*) FILTER (WHERE starts_with(path, 'landing/sync_raw/') AND NOT ends_with(path, '/')
                          AND length > 0) AS file_count
  FROM lake_files
)
SELECT CASE WHEN listed = 0 THEN CAST(error('Input location is missing') AS BIGINT)
            ELSE file_count END AS file_count,
       file_count >= 1 AS passed
FROM c
