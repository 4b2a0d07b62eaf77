-- Full 82-column flow records: every feature group joined on the flow key.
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
),
q_assemble_flows AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp, CAST(max(ts_us) - min(ts_us) AS DOUBLE) AS flow_duration, CAST(count(*) AS BIGINT) AS packets
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
q_flow_volume AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       CAST(count_if(fwd) AS DOUBLE) AS tot_fwd_pkts, CAST(count_if(NOT fwd) AS DOUBLE) AS tot_bwd_pkts,
       CAST(sum(CASE WHEN fwd THEN payload_len ELSE 0 END) AS DOUBLE) AS totlen_fwd_pkts, CAST(sum(CASE WHEN NOT fwd THEN payload_len ELSE 0 END) AS DOUBLE) AS totlen_bwd_pkts,
       CASE WHEN (((max(ts_us) - min(ts_us)) / 1e6)) <> 0 THEN CAST(sum(CASE WHEN fwd THEN payload_len ELSE 0 END) + sum(CASE WHEN NOT fwd THEN payload_len ELSE 0 END) AS DOUBLE) / (((max(ts_us) - min(ts_us)) / 1e6)) ELSE 0.0 END AS flow_byts_s,
       CASE WHEN (((max(ts_us) - min(ts_us)) / 1e6)) <> 0 THEN CAST(count(*) AS DOUBLE) / (((max(ts_us) - min(ts_us)) / 1e6)) ELSE 0.0 END AS flow_pkts_s,
       CASE WHEN (((max(ts_us) - min(ts_us)) / 1e6)) <> 0 THEN CAST(count_if(fwd) AS DOUBLE) / (((max(ts_us) - min(ts_us)) / 1e6)) ELSE 0.0 END AS fwd_pkts_s,
       CASE WHEN (((max(ts_us) - min(ts_us)) / 1e6)) <> 0 THEN CAST(count_if(NOT fwd) AS DOUBLE) / (((max(ts_us) - min(ts_us)) / 1e6)) ELSE 0.0 END AS bwd_pkts_s,
       CASE WHEN (count_if(fwd)) <> 0 THEN CAST(count_if(NOT fwd) AS DOUBLE) / (count_if(fwd)) ELSE 0.0 END AS down_up_ratio
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
q_flow_packet_lengths AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       coalesce(CAST(max(CASE WHEN fwd THEN payload_len END) AS DOUBLE), 0.0) AS fwd_pkt_len_max, coalesce(CAST(min(CASE WHEN fwd THEN payload_len END) AS DOUBLE), 0.0) AS fwd_pkt_len_min, coalesce(CAST(avg(CASE WHEN fwd THEN payload_len END) AS DOUBLE), 0.0) AS fwd_pkt_len_mean, coalesce(CAST(stddev_pop(CASE WHEN fwd THEN payload_len END) AS DOUBLE), 0.0) AS fwd_pkt_len_std,
       coalesce(CAST(max(CASE WHEN NOT fwd THEN payload_len END) AS DOUBLE), 0.0) AS bwd_pkt_len_max, coalesce(CAST(min(CASE WHEN NOT fwd THEN payload_len END) AS DOUBLE), 0.0) AS bwd_pkt_len_min, coalesce(CAST(avg(CASE WHEN NOT fwd THEN payload_len END) AS DOUBLE), 0.0) AS bwd_pkt_len_mean, coalesce(CAST(stddev_pop(CASE WHEN NOT fwd THEN payload_len END) AS DOUBLE), 0.0) AS bwd_pkt_len_std,
       coalesce(CAST(max(payload_len) AS DOUBLE), 0.0) AS pkt_len_max, coalesce(CAST(min(payload_len) AS DOUBLE), 0.0) AS pkt_len_min, coalesce(CAST(avg(payload_len) AS DOUBLE), 0.0) AS pkt_len_mean, coalesce(CAST(stddev_pop(payload_len) AS DOUBLE), 0.0) AS pkt_len_std,
       coalesce(CAST(var_pop(payload_len) AS DOUBLE), 0.0) AS pkt_len_var,
       coalesce(CAST(avg(payload_len) AS DOUBLE), 0.0) AS pkt_size_avg,
       coalesce(CAST(avg(CASE WHEN fwd THEN payload_len END) AS DOUBLE), 0.0) AS fwd_seg_size_avg,
       coalesce(CAST(avg(CASE WHEN NOT fwd THEN payload_len END) AS DOUBLE), 0.0) AS bwd_seg_size_avg
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
q_flow_inter_arrival AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       coalesce(CAST(avg(gap) AS DOUBLE), 0.0) AS flow_iat_mean, coalesce(CAST(stddev_pop(gap) AS DOUBLE), 0.0) AS flow_iat_std, coalesce(CAST(max(gap) AS DOUBLE), 0.0) AS flow_iat_max, coalesce(CAST(min(gap) AS DOUBLE), 0.0) AS flow_iat_min,
       coalesce(CAST(sum(CASE WHEN fwd THEN dir_gap END) AS DOUBLE), 0.0) AS fwd_iat_tot, coalesce(CAST(avg(CASE WHEN fwd THEN dir_gap END) AS DOUBLE), 0.0) AS fwd_iat_mean, coalesce(CAST(stddev_pop(CASE WHEN fwd THEN dir_gap END) AS DOUBLE), 0.0) AS fwd_iat_std, coalesce(CAST(max(CASE WHEN fwd THEN dir_gap END) AS DOUBLE), 0.0) AS fwd_iat_max, coalesce(CAST(min(CASE WHEN fwd THEN dir_gap END) AS DOUBLE), 0.0) AS fwd_iat_min,
       coalesce(CAST(sum(CASE WHEN NOT fwd THEN dir_gap END) AS DOUBLE), 0.0) AS bwd_iat_tot, coalesce(CAST(avg(CASE WHEN NOT fwd THEN dir_gap END) AS DOUBLE), 0.0) AS bwd_iat_mean, coalesce(CAST(stddev_pop(CASE WHEN NOT fwd THEN dir_gap END) AS DOUBLE), 0.0) AS bwd_iat_std, coalesce(CAST(max(CASE WHEN NOT fwd THEN dir_gap END) AS DOUBLE), 0.0) AS bwd_iat_max, coalesce(CAST(min(CASE WHEN NOT fwd THEN dir_gap END) AS DOUBLE), 0.0) AS bwd_iat_min
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
q_flow_tcp_flags AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       CAST(count_if((tcp_flags & 1) <> 0) AS DOUBLE) AS fin_flag_cnt,
       CAST(count_if((tcp_flags & 2) <> 0) AS DOUBLE) AS syn_flag_cnt,
       CAST(count_if((tcp_flags & 4) <> 0) AS DOUBLE) AS rst_flag_cnt,
       CAST(count_if((tcp_flags & 8) <> 0) AS DOUBLE) AS psh_flag_cnt,
       CAST(count_if((tcp_flags & 16) <> 0) AS DOUBLE) AS ack_flag_cnt,
       CAST(count_if((tcp_flags & 32) <> 0) AS DOUBLE) AS urg_flag_cnt,
       CAST(count_if((tcp_flags & 64) <> 0) AS DOUBLE) AS ece_flag_cnt,
       CAST(count_if((tcp_flags & 128) <> 0) AS DOUBLE) AS cwr_flag_count,
       CAST(count_if(fwd AND (tcp_flags & 8) <> 0) AS DOUBLE) AS fwd_psh_flags,
       CAST(count_if(NOT fwd AND (tcp_flags & 8) <> 0) AS DOUBLE) AS bwd_psh_flags,
       CAST(count_if(fwd AND (tcp_flags & 32) <> 0) AS DOUBLE) AS fwd_urg_flags,
       CAST(count_if(NOT fwd AND (tcp_flags & 32) <> 0) AS DOUBLE) AS bwd_urg_flags
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
q_flow_headers AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       coalesce(CAST(sum(CASE WHEN fwd THEN header_len END) AS DOUBLE), 0.0) AS fwd_header_len,
       coalesce(CAST(sum(CASE WHEN NOT fwd THEN header_len END) AS DOUBLE), 0.0) AS bwd_header_len,
       coalesce(CAST(min(CASE WHEN fwd THEN header_len END) AS DOUBLE), 0.0) AS fwd_seg_size_min,
       CAST(count_if(fwd AND payload_len > 0) AS DOUBLE) AS fwd_act_data_pkts,
       coalesce(CAST(arg_min_null(tcp_window, (ts_us, packet_id)) FILTER (WHERE fwd) AS DOUBLE), 0.0) AS init_fwd_win_byts,
       coalesce(CAST(arg_min_null(tcp_window, (ts_us, packet_id)) FILTER (WHERE NOT fwd) AS DOUBLE), 0.0) AS init_bwd_win_byts
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
r AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us ORDER BY ts_us, packet_id ROWS UNBOUNDED PRECEDING) AS run_no
  FROM fp
), runs AS (
  SELECT f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us, run_no, CAST(max(ts_us) - min(ts_us) AS DOUBLE) AS active,
         CAST(max(CASE WHEN gap > 5000000 THEN gap END) AS DOUBLE) AS idle
  FROM r GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us, run_no
),
q_flow_active_idle AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       coalesce(CAST(max(active) AS DOUBLE), 0.0) AS active_max, coalesce(CAST(min(active) AS DOUBLE), 0.0) AS active_min, coalesce(CAST(avg(active) AS DOUBLE), 0.0) AS active_mean, coalesce(CAST(stddev_pop(active) AS DOUBLE), 0.0) AS active_std,
       coalesce(CAST(max(idle) AS DOUBLE), 0.0) AS idle_max, coalesce(CAST(min(idle) AS DOUBLE), 0.0) AS idle_min, coalesce(CAST(avg(idle) AS DOUBLE), 0.0) AS idle_mean, coalesce(CAST(stddev_pop(idle) AS DOUBLE), 0.0) AS idle_std
FROM runs GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
),
pay AS (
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
),
q_flow_bulk AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       CASE WHEN (coalesce(nf, 0)) <> 0 THEN CAST(coalesce(bf, 0) AS DOUBLE) / (coalesce(nf, 0)) ELSE 0.0 END AS fwd_byts_b_avg,
       CASE WHEN (coalesce(nf, 0)) <> 0 THEN CAST(coalesce(pf, 0) AS DOUBLE) / (coalesce(nf, 0)) ELSE 0.0 END AS fwd_pkts_b_avg,
       CASE WHEN (coalesce(df, 0) / 1e6) <> 0 THEN CAST(coalesce(bf, 0) AS DOUBLE) / (coalesce(df, 0) / 1e6) ELSE 0.0 END AS fwd_blk_rate_avg,
       CASE WHEN (coalesce(nb, 0)) <> 0 THEN CAST(coalesce(bb, 0) AS DOUBLE) / (coalesce(nb, 0)) ELSE 0.0 END AS bwd_byts_b_avg,
       CASE WHEN (coalesce(nb, 0)) <> 0 THEN CAST(coalesce(pb, 0) AS DOUBLE) / (coalesce(nb, 0)) ELSE 0.0 END AS bwd_pkts_b_avg,
       CASE WHEN (coalesce(db, 0) / 1e6) <> 0 THEN CAST(coalesce(bb, 0) AS DOUBLE) / (coalesce(db, 0) / 1e6) ELSE 0.0 END AS bwd_blk_rate_avg
FROM flows LEFT JOIN per USING (f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us)
),
q_flow_subflows AS (
SELECT f_src_ip AS src_ip, f_src_port AS src_port, f_dst_ip AS dst_ip, f_dst_port AS dst_port, protocol, make_timestamp(start_us) AS timestamp,
       CASE WHEN ((count_if(coalesce(gap > 1000000, false)) + 1)) <> 0 THEN CAST(count_if(fwd) AS DOUBLE) / ((count_if(coalesce(gap > 1000000, false)) + 1)) ELSE 0.0 END AS subflow_fwd_pkts, CASE WHEN ((count_if(coalesce(gap > 1000000, false)) + 1)) <> 0 THEN CAST(count_if(NOT fwd) AS DOUBLE) / ((count_if(coalesce(gap > 1000000, false)) + 1)) ELSE 0.0 END AS subflow_bwd_pkts,
       CASE WHEN ((count_if(coalesce(gap > 1000000, false)) + 1)) <> 0 THEN CAST(sum(CASE WHEN fwd THEN payload_len ELSE 0 END) AS DOUBLE) / ((count_if(coalesce(gap > 1000000, false)) + 1)) ELSE 0.0 END AS subflow_fwd_byts, CASE WHEN ((count_if(coalesce(gap > 1000000, false)) + 1)) <> 0 THEN CAST(sum(CASE WHEN NOT fwd THEN payload_len ELSE 0 END) AS DOUBLE) / ((count_if(coalesce(gap > 1000000, false)) + 1)) ELSE 0.0 END AS subflow_bwd_byts
FROM fp GROUP BY f_src_ip, f_src_port, f_dst_ip, f_dst_port, protocol, start_us
)
SELECT a.src_ip, a.dst_ip, a.src_port, a.dst_port, a.protocol, a.timestamp, a.flow_duration, q_flow_volume.flow_byts_s, q_flow_volume.flow_pkts_s, q_flow_volume.fwd_pkts_s, q_flow_volume.bwd_pkts_s, q_flow_volume.tot_fwd_pkts, q_flow_volume.tot_bwd_pkts, q_flow_volume.totlen_fwd_pkts, q_flow_volume.totlen_bwd_pkts, q_flow_packet_lengths.fwd_pkt_len_max, q_flow_packet_lengths.fwd_pkt_len_min, q_flow_packet_lengths.fwd_pkt_len_mean, q_flow_packet_lengths.fwd_pkt_len_std, q_flow_packet_lengths.bwd_pkt_len_max, q_flow_packet_lengths.bwd_pkt_len_min, q_flow_packet_lengths.bwd_pkt_len_mean, q_flow_packet_lengths.bwd_pkt_len_std, q_flow_packet_lengths.pkt_len_max, q_flow_packet_lengths.pkt_len_min, q_flow_packet_lengths.pkt_len_mean, q_flow_packet_lengths.pkt_len_std, q_flow_packet_lengths.pkt_len_var, q_flow_headers.fwd_header_len, q_flow_headers.bwd_header_len, q_flow_headers.fwd_seg_size_min, q_flow_headers.fwd_act_data_pkts, q_flow_inter_arrival.flow_iat_mean, q_flow_inter_arrival.flow_iat_max, q_flow_inter_arrival.flow_iat_min, q_flow_inter_arrival.flow_iat_std, q_flow_inter_arrival.fwd_iat_tot, q_flow_inter_arrival.fwd_iat_max, q_flow_inter_arrival.fwd_iat_min, q_flow_inter_arrival.fwd_iat_mean, q_flow_inter_arrival.fwd_iat_std, q_flow_inter_arrival.bwd_iat_tot, q_flow_inter_arrival.bwd_iat_max, q_flow_inter_arrival.bwd_iat_min, q_flow_inter_arrival.bwd_iat_mean, q_flow_inter_arrival.bwd_iat_std, q_flow_tcp_flags.fwd_psh_flags, q_flow_tcp_flags.bwd_psh_flags, q_flow_tcp_flags.fwd_urg_flags, q_flow_tcp_flags.bwd_urg_flags, q_flow_tcp_flags.fin_flag_cnt, q_flow_tcp_flags.syn_flag_cnt, q_flow_tcp_flags.rst_flag_cnt, q_flow_tcp_flags.psh_flag_cnt, q_flow_tcp_flags.ack_flag_cnt, q_flow_tcp_flags.urg_flag_cnt, q_flow_tcp_flags.ece_flag_cnt, q_flow_volume.down_up_ratio, q_flow_packet_lengths.pkt_size_avg, q_flow_headers.init_fwd_win_byts, q_flow_headers.init_bwd_win_byts, q_flow_active_idle.active_max, q_flow_active_idle.active_min, q_flow_active_idle.active_mean, q_flow_active_idle.active_std, q_flow_active_idle.idle_max, q_flow_active_idle.idle_min, q_flow_active_idle.idle_mean, q_flow_active_idle.idle_std, q_flow_bulk.fwd_byts_b_avg, q_flow_bulk.fwd_pkts_b_avg, q_flow_bulk.bwd_byts_b_avg, q_flow_bulk.bwd_pkts_b_avg, q_flow_bulk.fwd_blk_rate_avg, q_flow_bulk.bwd_blk_rate_avg, q_flow_packet_lengths.fwd_seg_size_avg, q_flow_packet_lengths.bwd_seg_size_avg, q_flow_tcp_flags.cwr_flag_count, q_flow_subflows.subflow_fwd_pkts, q_flow_subflows.subflow_bwd_pkts, q_flow_subflows.subflow_fwd_byts, q_flow_subflows.subflow_bwd_byts
FROM q_assemble_flows a
JOIN q_flow_volume ON a.src_ip IS NOT DISTINCT FROM q_flow_volume.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_volume.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_volume.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_volume.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_volume.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_volume.timestamp
JOIN q_flow_packet_lengths ON a.src_ip IS NOT DISTINCT FROM q_flow_packet_lengths.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_packet_lengths.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_packet_lengths.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_packet_lengths.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_packet_lengths.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_packet_lengths.timestamp
JOIN q_flow_inter_arrival ON a.src_ip IS NOT DISTINCT FROM q_flow_inter_arrival.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_inter_arrival.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_inter_arrival.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_inter_arrival.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_inter_arrival.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_inter_arrival.timestamp
JOIN q_flow_tcp_flags ON a.src_ip IS NOT DISTINCT FROM q_flow_tcp_flags.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_tcp_flags.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_tcp_flags.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_tcp_flags.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_tcp_flags.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_tcp_flags.timestamp
JOIN q_flow_headers ON a.src_ip IS NOT DISTINCT FROM q_flow_headers.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_headers.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_headers.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_headers.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_headers.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_headers.timestamp
JOIN q_flow_active_idle ON a.src_ip IS NOT DISTINCT FROM q_flow_active_idle.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_active_idle.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_active_idle.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_active_idle.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_active_idle.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_active_idle.timestamp
JOIN q_flow_bulk ON a.src_ip IS NOT DISTINCT FROM q_flow_bulk.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_bulk.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_bulk.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_bulk.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_bulk.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_bulk.timestamp
JOIN q_flow_subflows ON a.src_ip IS NOT DISTINCT FROM q_flow_subflows.src_ip AND a.src_port IS NOT DISTINCT FROM q_flow_subflows.src_port AND a.dst_ip IS NOT DISTINCT FROM q_flow_subflows.dst_ip AND a.dst_port IS NOT DISTINCT FROM q_flow_subflows.dst_port AND a.protocol IS NOT DISTINCT FROM q_flow_subflows.protocol AND a.timestamp IS NOT DISTINCT FROM q_flow_subflows.timestamp
