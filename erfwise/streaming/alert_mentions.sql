-- Distinct lines mentioning ERROR, CRITICAL or ALERT (case-sensitive).
SELECT log_file, byte_offset, any_value(value) AS raw
FROM log_lines
WHERE contains(value, 'ERROR') OR contains(value, 'CRITICAL') OR contains(value, 'ALERT')
GROUP BY log_file, byte_offset
