-- Bidirectional flows at a 120 s idle timeout: key, duration, packets.
WITH p AS (
  SELECT *,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port) THEN 0 ELSE 1 END AS side
  FROM captured_packets WHERE protocol IN (6, 17)
), k AS (
  SELECT *,
         CASE WHEN side = 0 THEN src_ip ELSE dst_ip END AS lo_ip,
         CASE WHEN side = 0 THEN src_port ELSE dst_port END AS lo_port,
         CASE WHEN side = 0 THEN dst_ip ELSE src_ip END AS hi_ip,
         CASE WHEN side = 0 THEN dst_port ELSE src_port END AS hi_port
  FROM p
), g AS (
  SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY lo_ip, lo_port, hi_ip, hi_port, protocol ORDER BY ts_us, packet_id) AS gap0
  FROM k
), s AS (
  SELECT *, sum(CASE WHEN gap0 IS NULL OR gap0 > 120000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY lo_ip, lo_port, hi_ip, hi_port, protocol ORDER BY ts_us, packet_id ROWS UNBOUNDED PRECEDING) AS flow_no
  FROM g
), f AS (
  SELECT *,
         first_value(side) OVER (PARTITION BY lo_ip, lo_port, hi_ip, hi_port, protocol, flow_no ORDER BY ts_us, packet_id) AS start_side,
         min(ts_us) OVER (PARTITION BY lo_ip, lo_port, hi_ip, hi_port, protocol, flow_no) AS start_us,
         CASE WHEN gap0 IS NULL OR gap0 > 120000000 THEN NULL ELSE gap0 END AS gap
  FROM s
), fp AS (
  SELECT *, side = start_side AS fwd,
         ts_us - lag(ts_us) OVER (PARTITION BY lo_ip, lo_port, hi_ip, hi_port, protocol, flow_no, side ORDER BY ts_us, packet_id) AS dir_gap,
         CASE WHEN start_side = 0 THEN lo_ip ELSE hi_ip END AS f_src_ip,
         CASE WHEN start_side = 0 THEN lo_port ELSE hi_port END AS f_src_port,
         CASE WHEN start_side = 0 THEN hi_ip ELSE lo_ip END AS f_dst_ip,
         CASE WHEN start_side = 0 THEN hi_port ELSE lo_port END AS f_dst_port
  FROM f
)
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp, CAST(max(ts_us) - min(ts_us) AS DOUBLE) AS flow_duration, CAST(count(*) AS BIGINT) AS packets
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
