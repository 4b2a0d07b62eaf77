-- The latest log row per window and host pair: largest batch_id, then largest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, src_ip, dst_ip
                               ORDER BY batch_id DESC, id DESC) AS rn
  FROM alert_log
) WHERE rn = 1
