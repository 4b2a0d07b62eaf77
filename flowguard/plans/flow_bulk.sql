-- Bulk-transfer averages per direction per flow (runs of 4+ payload packets, 1 s gap).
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
), pay AS (
  SELECT *, lag(side) OVER w AS prev_side, ts_us - lag(ts_us) OVER w AS pgap
  FROM fp WHERE payload_len > 0
  WINDOW w AS (PARTITION BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us ORDER BY ts_us, packet_id)
), b AS (
  SELECT *, sum(CASE WHEN prev_side IS NULL OR prev_side <> side OR pgap > 1000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us ORDER BY ts_us, packet_id ROWS UNBOUNDED PRECEDING) AS bulk_no
  FROM pay
), bulks AS (
  SELECT f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us, bulk_no, bool_or(fwd) AS fwd, count(*) AS pkts, sum(payload_len) AS byts,
         max(ts_us) - min(ts_us) AS dur
  FROM b GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us, bulk_no HAVING count(*) >= 4
), per AS (
  SELECT f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us,
         count_if(fwd) AS nf, sum(CASE WHEN fwd THEN byts ELSE 0 END) AS bf,
         sum(CASE WHEN fwd THEN pkts ELSE 0 END) AS pf, sum(CASE WHEN fwd THEN dur ELSE 0 END) AS df,
         count_if(NOT fwd) AS nb, sum(CASE WHEN NOT fwd THEN byts ELSE 0 END) AS bb,
         sum(CASE WHEN NOT fwd THEN pkts ELSE 0 END) AS pb, sum(CASE WHEN NOT fwd THEN dur ELSE 0 END) AS db
  FROM bulks GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
), flows AS (
  SELECT DISTINCT f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us FROM fp
)
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       CASE WHEN (coalesce(nf, 0)) <> 0 THEN CAST(coalesce(bf, 0) AS DOUBLE) / (coalesce(nf, 0)) ELSE 0.0 END AS fwd_byts_b_avg,
       CASE WHEN (coalesce(nf, 0)) <> 0 THEN CAST(coalesce(pf, 0) AS DOUBLE) / (coalesce(nf, 0)) ELSE 0.0 END AS fwd_pkts_b_avg,
       CASE WHEN (coalesce(df, 0) / 1e6) <> 0 THEN CAST(coalesce(bf, 0) AS DOUBLE) / (coalesce(df, 0) / 1e6) ELSE 0.0 END AS fwd_blk_rate_avg,
       CASE WHEN (coalesce(nb, 0)) <> 0 THEN CAST(coalesce(bb, 0) AS DOUBLE) / (coalesce(nb, 0)) ELSE 0.0 END AS bwd_byts_b_avg,
       CASE WHEN (coalesce(nb, 0)) <> 0 THEN CAST(coalesce(pb, 0) AS DOUBLE) / (coalesce(nb, 0)) ELSE 0.0 END AS bwd_pkts_b_avg,
       CASE WHEN (coalesce(db, 0) / 1e6) <> 0 THEN CAST(coalesce(bb, 0) AS DOUBLE) / (coalesce(db, 0) / 1e6) ELSE 0.0 END AS bwd_blk_rate_avg
FROM flows LEFT JOIN per USING (f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us)
