-- Sources ranked by distinct alerted (window, destination) pairs; top 10.
WITH s AS (
  SELECT src_ip, CAST(count(DISTINCT (window_start, dst_ip)) AS BIGINT) AS windows,
         CAST(count(DISTINCT dst_ip) AS BIGINT) AS targets,
         min(window_start) AS first_window, max(window_start) AS last_window
  FROM alert_log GROUP BY src_ip
)
SELECT CAST(row_number() OVER (ORDER BY windows DESC, src_ip) AS INTEGER) AS rank,
       src_ip, windows, targets, first_window, last_window
FROM s ORDER BY windows DESC, src_ip LIMIT 10
