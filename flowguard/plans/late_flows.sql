-- Distinct flows received more than 600 s after their event time.
WITH t AS (
  SELECT flow_id, capture_file, received_at, CASE
    WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}') THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP)
  END AS ts FROM flow_records
), l AS (
  SELECT flow_id, capture_file, ts, received_at,
         CAST(epoch_us(received_at) - epoch_us(ts) AS DOUBLE) / 1e6 AS lateness_s
  FROM t WHERE ts IS NOT NULL
)
SELECT flow_id, min(capture_file) AS capture_file, min(ts) AS ts, min(received_at) AS received_at,
       min(lateness_s) AS lateness_s,
       make_timestamp(CAST(floor(epoch_us(min(ts)) / 10000000) AS BIGINT) * 10000000) AS window_start
FROM l WHERE lateness_s > 600 GROUP BY flow_id
