-- Sample standard deviation and scale factor of each of the 72 model features.
WITH a AS (
  SELECT coalesce(stddev_samp(CASE WHEN dst_port IS NOT NULL AND NOT isnan(dst_port) AND NOT isinf(dst_port) THEN dst_port ELSE 0.0 END), 0.0) AS s0,
         coalesce(stddev_samp(CASE WHEN protocol IS NOT NULL AND NOT isnan(protocol) AND NOT isinf(protocol) THEN protocol ELSE 0.0 END), 0.0) AS s1,
         coalesce(stddev_samp(CASE WHEN flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration) THEN flow_duration ELSE 0.0 END), 0.0) AS s2,
         coalesce(stddev_samp(CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts) THEN tot_fwd_pkts ELSE 0.0 END), 0.0) AS s3,
         coalesce(stddev_samp(CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts) THEN tot_bwd_pkts ELSE 0.0 END), 0.0) AS s4,
         coalesce(stddev_samp(CASE WHEN totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts) THEN totlen_fwd_pkts ELSE 0.0 END), 0.0) AS s5,
         coalesce(stddev_samp(CASE WHEN totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts) THEN totlen_bwd_pkts ELSE 0.0 END), 0.0) AS s6,
         coalesce(stddev_samp(CASE WHEN fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max) THEN fwd_pkt_len_max ELSE 0.0 END), 0.0) AS s7,
         coalesce(stddev_samp(CASE WHEN fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min) THEN fwd_pkt_len_min ELSE 0.0 END), 0.0) AS s8,
         coalesce(stddev_samp(CASE WHEN fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean) THEN fwd_pkt_len_mean ELSE 0.0 END), 0.0) AS s9,
         coalesce(stddev_samp(CASE WHEN fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std) THEN fwd_pkt_len_std ELSE 0.0 END), 0.0) AS s10,
         coalesce(stddev_samp(CASE WHEN bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max) THEN bwd_pkt_len_max ELSE 0.0 END), 0.0) AS s11,
         coalesce(stddev_samp(CASE WHEN bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min) THEN bwd_pkt_len_min ELSE 0.0 END), 0.0) AS s12,
         coalesce(stddev_samp(CASE WHEN bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean) THEN bwd_pkt_len_mean ELSE 0.0 END), 0.0) AS s13,
         coalesce(stddev_samp(CASE WHEN bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std) THEN bwd_pkt_len_std ELSE 0.0 END), 0.0) AS s14,
         coalesce(stddev_samp(CASE WHEN flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s) THEN flow_byts_s ELSE 0.0 END), 0.0) AS s15,
         coalesce(stddev_samp(CASE WHEN flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s) THEN flow_pkts_s ELSE 0.0 END), 0.0) AS s16,
         coalesce(stddev_samp(CASE WHEN flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean) THEN flow_iat_mean ELSE 0.0 END), 0.0) AS s17,
         coalesce(stddev_samp(CASE WHEN flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std) THEN flow_iat_std ELSE 0.0 END), 0.0) AS s18,
         coalesce(stddev_samp(CASE WHEN flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max) THEN flow_iat_max ELSE 0.0 END), 0.0) AS s19,
         coalesce(stddev_samp(CASE WHEN flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min) THEN flow_iat_min ELSE 0.0 END), 0.0) AS s20,
         coalesce(stddev_samp(CASE WHEN fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot) THEN fwd_iat_tot ELSE 0.0 END), 0.0) AS s21,
         coalesce(stddev_samp(CASE WHEN fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean) THEN fwd_iat_mean ELSE 0.0 END), 0.0) AS s22,
         coalesce(stddev_samp(CASE WHEN fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std) THEN fwd_iat_std ELSE 0.0 END), 0.0) AS s23,
         coalesce(stddev_samp(CASE WHEN fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max) THEN fwd_iat_max ELSE 0.0 END), 0.0) AS s24,
         coalesce(stddev_samp(CASE WHEN fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min) THEN fwd_iat_min ELSE 0.0 END), 0.0) AS s25,
         coalesce(stddev_samp(CASE WHEN bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot) THEN bwd_iat_tot ELSE 0.0 END), 0.0) AS s26,
         coalesce(stddev_samp(CASE WHEN bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean) THEN bwd_iat_mean ELSE 0.0 END), 0.0) AS s27,
         coalesce(stddev_samp(CASE WHEN bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std) THEN bwd_iat_std ELSE 0.0 END), 0.0) AS s28,
         coalesce(stddev_samp(CASE WHEN bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max) THEN bwd_iat_max ELSE 0.0 END), 0.0) AS s29,
         coalesce(stddev_samp(CASE WHEN bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min) THEN bwd_iat_min ELSE 0.0 END), 0.0) AS s30,
         coalesce(stddev_samp(CASE WHEN fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags) THEN fwd_psh_flags ELSE 0.0 END), 0.0) AS s31,
         coalesce(stddev_samp(CASE WHEN bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags) THEN bwd_psh_flags ELSE 0.0 END), 0.0) AS s32,
         coalesce(stddev_samp(CASE WHEN fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags) THEN fwd_urg_flags ELSE 0.0 END), 0.0) AS s33,
         coalesce(stddev_samp(CASE WHEN bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags) THEN bwd_urg_flags ELSE 0.0 END), 0.0) AS s34,
         coalesce(stddev_samp(CASE WHEN fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len) THEN fwd_header_len ELSE 0.0 END), 0.0) AS s35,
         coalesce(stddev_samp(CASE WHEN bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len) THEN bwd_header_len ELSE 0.0 END), 0.0) AS s36,
         coalesce(stddev_samp(CASE WHEN fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s) THEN fwd_pkts_s ELSE 0.0 END), 0.0) AS s37,
         coalesce(stddev_samp(CASE WHEN bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s) THEN bwd_pkts_s ELSE 0.0 END), 0.0) AS s38,
         coalesce(stddev_samp(CASE WHEN pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min) THEN pkt_len_min ELSE 0.0 END), 0.0) AS s39,
         coalesce(stddev_samp(CASE WHEN pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max) THEN pkt_len_max ELSE 0.0 END), 0.0) AS s40,
         coalesce(stddev_samp(CASE WHEN pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean) THEN pkt_len_mean ELSE 0.0 END), 0.0) AS s41,
         coalesce(stddev_samp(CASE WHEN pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std) THEN pkt_len_std ELSE 0.0 END), 0.0) AS s42,
         coalesce(stddev_samp(CASE WHEN pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var) THEN pkt_len_var ELSE 0.0 END), 0.0) AS s43,
         coalesce(stddev_samp(CASE WHEN fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt) THEN fin_flag_cnt ELSE 0.0 END), 0.0) AS s44,
         coalesce(stddev_samp(CASE WHEN syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt) THEN syn_flag_cnt ELSE 0.0 END), 0.0) AS s45,
         coalesce(stddev_samp(CASE WHEN rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt) THEN rst_flag_cnt ELSE 0.0 END), 0.0) AS s46,
         coalesce(stddev_samp(CASE WHEN psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt) THEN psh_flag_cnt ELSE 0.0 END), 0.0) AS s47,
         coalesce(stddev_samp(CASE WHEN ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt) THEN ack_flag_cnt ELSE 0.0 END), 0.0) AS s48,
         coalesce(stddev_samp(CASE WHEN urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt) THEN urg_flag_cnt ELSE 0.0 END), 0.0) AS s49,
         coalesce(stddev_samp(CASE WHEN cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count) THEN cwr_flag_count ELSE 0.0 END), 0.0) AS s50,
         coalesce(stddev_samp(CASE WHEN ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt) THEN ece_flag_cnt ELSE 0.0 END), 0.0) AS s51,
         coalesce(stddev_samp(CASE WHEN down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio) THEN down_up_ratio ELSE 0.0 END), 0.0) AS s52,
         coalesce(stddev_samp(CASE WHEN pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg) THEN pkt_size_avg ELSE 0.0 END), 0.0) AS s53,
         coalesce(stddev_samp(CASE WHEN fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg) THEN fwd_seg_size_avg ELSE 0.0 END), 0.0) AS s54,
         coalesce(stddev_samp(CASE WHEN fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg) THEN fwd_byts_b_avg ELSE 0.0 END), 0.0) AS s55,
         coalesce(stddev_samp(CASE WHEN bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg) THEN bwd_byts_b_avg ELSE 0.0 END), 0.0) AS s56,
         coalesce(stddev_samp(CASE WHEN subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts) THEN subflow_fwd_pkts ELSE 0.0 END), 0.0) AS s57,
         coalesce(stddev_samp(CASE WHEN subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts) THEN subflow_fwd_byts ELSE 0.0 END), 0.0) AS s58,
         coalesce(stddev_samp(CASE WHEN subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts) THEN subflow_bwd_pkts ELSE 0.0 END), 0.0) AS s59,
         coalesce(stddev_samp(CASE WHEN subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts) THEN subflow_bwd_byts ELSE 0.0 END), 0.0) AS s60,
         coalesce(stddev_samp(CASE WHEN init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts) THEN init_fwd_win_byts ELSE 0.0 END), 0.0) AS s61,
         coalesce(stddev_samp(CASE WHEN init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts) THEN init_bwd_win_byts ELSE 0.0 END), 0.0) AS s62,
         coalesce(stddev_samp(CASE WHEN fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts) THEN fwd_act_data_pkts ELSE 0.0 END), 0.0) AS s63,
         coalesce(stddev_samp(CASE WHEN active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean) THEN active_mean ELSE 0.0 END), 0.0) AS s64,
         coalesce(stddev_samp(CASE WHEN active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std) THEN active_std ELSE 0.0 END), 0.0) AS s65,
         coalesce(stddev_samp(CASE WHEN active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max) THEN active_max ELSE 0.0 END), 0.0) AS s66,
         coalesce(stddev_samp(CASE WHEN active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min) THEN active_min ELSE 0.0 END), 0.0) AS s67,
         coalesce(stddev_samp(CASE WHEN idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean) THEN idle_mean ELSE 0.0 END), 0.0) AS s68,
         coalesce(stddev_samp(CASE WHEN idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std) THEN idle_std ELSE 0.0 END), 0.0) AS s69,
         coalesce(stddev_samp(CASE WHEN idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max) THEN idle_max ELSE 0.0 END), 0.0) AS s70,
         coalesce(stddev_samp(CASE WHEN idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min) THEN idle_min ELSE 0.0 END), 0.0) AS s71
  FROM labeled_flows
), l AS (
SELECT 'dst_port' AS feature, CAST(0 AS INTEGER) AS position, s0 AS std_dev FROM a
UNION ALL SELECT 'protocol' AS feature, CAST(1 AS INTEGER) AS position, s1 AS std_dev FROM a
UNION ALL SELECT 'flow_duration' AS feature, CAST(2 AS INTEGER) AS position, s2 AS std_dev FROM a
UNION ALL SELECT 'tot_fwd_pkts' AS feature, CAST(3 AS INTEGER) AS position, s3 AS std_dev FROM a
UNION ALL SELECT 'tot_bwd_pkts' AS feature, CAST(4 AS INTEGER) AS position, s4 AS std_dev FROM a
UNION ALL SELECT 'totlen_fwd_pkts' AS feature, CAST(5 AS INTEGER) AS position, s5 AS std_dev FROM a
UNION ALL SELECT 'totlen_bwd_pkts' AS feature, CAST(6 AS INTEGER) AS position, s6 AS std_dev FROM a
UNION ALL SELECT 'fwd_pkt_len_max' AS feature, CAST(7 AS INTEGER) AS position, s7 AS std_dev FROM a
UNION ALL SELECT 'fwd_pkt_len_min' AS feature, CAST(8 AS INTEGER) AS position, s8 AS std_dev FROM a
UNION ALL SELECT 'fwd_pkt_len_mean' AS feature, CAST(9 AS INTEGER) AS position, s9 AS std_dev FROM a
UNION ALL SELECT 'fwd_pkt_len_std' AS feature, CAST(10 AS INTEGER) AS position, s10 AS std_dev FROM a
UNION ALL SELECT 'bwd_pkt_len_max' AS feature, CAST(11 AS INTEGER) AS position, s11 AS std_dev FROM a
UNION ALL SELECT 'bwd_pkt_len_min' AS feature, CAST(12 AS INTEGER) AS position, s12 AS std_dev FROM a
UNION ALL SELECT 'bwd_pkt_len_mean' AS feature, CAST(13 AS INTEGER) AS position, s13 AS std_dev FROM a
UNION ALL SELECT 'bwd_pkt_len_std' AS feature, CAST(14 AS INTEGER) AS position, s14 AS std_dev FROM a
UNION ALL SELECT 'flow_byts_s' AS feature, CAST(15 AS INTEGER) AS position, s15 AS std_dev FROM a
UNION ALL SELECT 'flow_pkts_s' AS feature, CAST(16 AS INTEGER) AS position, s16 AS std_dev FROM a
UNION ALL SELECT 'flow_iat_mean' AS feature, CAST(17 AS INTEGER) AS position, s17 AS std_dev FROM a
UNION ALL SELECT 'flow_iat_std' AS feature, CAST(18 AS INTEGER) AS position, s18 AS std_dev FROM a
UNION ALL SELECT 'flow_iat_max' AS feature, CAST(19 AS INTEGER) AS position, s19 AS std_dev FROM a
UNION ALL SELECT 'flow_iat_min' AS feature, CAST(20 AS INTEGER) AS position, s20 AS std_dev FROM a
UNION ALL SELECT 'fwd_iat_tot' AS feature, CAST(21 AS INTEGER) AS position, s21 AS std_dev FROM a
UNION ALL SELECT 'fwd_iat_mean' AS feature, CAST(22 AS INTEGER) AS position, s22 AS std_dev FROM a
UNION ALL SELECT 'fwd_iat_std' AS feature, CAST(23 AS INTEGER) AS position, s23 AS std_dev FROM a
UNION ALL SELECT 'fwd_iat_max' AS feature, CAST(24 AS INTEGER) AS position, s24 AS std_dev FROM a
UNION ALL SELECT 'fwd_iat_min' AS feature, CAST(25 AS INTEGER) AS position, s25 AS std_dev FROM a
UNION ALL SELECT 'bwd_iat_tot' AS feature, CAST(26 AS INTEGER) AS position, s26 AS std_dev FROM a
UNION ALL SELECT 'bwd_iat_mean' AS feature, CAST(27 AS INTEGER) AS position, s27 AS std_dev FROM a
UNION ALL SELECT 'bwd_iat_std' AS feature, CAST(28 AS INTEGER) AS position, s28 AS std_dev FROM a
UNION ALL SELECT 'bwd_iat_max' AS feature, CAST(29 AS INTEGER) AS position, s29 AS std_dev FROM a
UNION ALL SELECT 'bwd_iat_min' AS feature, CAST(30 AS INTEGER) AS position, s30 AS std_dev FROM a
UNION ALL SELECT 'fwd_psh_flags' AS feature, CAST(31 AS INTEGER) AS position, s31 AS std_dev FROM a
UNION ALL SELECT 'bwd_psh_flags' AS feature, CAST(32 AS INTEGER) AS position, s32 AS std_dev FROM a
UNION ALL SELECT 'fwd_urg_flags' AS feature, CAST(33 AS INTEGER) AS position, s33 AS std_dev FROM a
UNION ALL SELECT 'bwd_urg_flags' AS feature, CAST(34 AS INTEGER) AS position, s34 AS std_dev FROM a
UNION ALL SELECT 'fwd_header_len' AS feature, CAST(35 AS INTEGER) AS position, s35 AS std_dev FROM a
UNION ALL SELECT 'bwd_header_len' AS feature, CAST(36 AS INTEGER) AS position, s36 AS std_dev FROM a
UNION ALL SELECT 'fwd_pkts_s' AS feature, CAST(37 AS INTEGER) AS position, s37 AS std_dev FROM a
UNION ALL SELECT 'bwd_pkts_s' AS feature, CAST(38 AS INTEGER) AS position, s38 AS std_dev FROM a
UNION ALL SELECT 'pkt_len_min' AS feature, CAST(39 AS INTEGER) AS position, s39 AS std_dev FROM a
UNION ALL SELECT 'pkt_len_max' AS feature, CAST(40 AS INTEGER) AS position, s40 AS std_dev FROM a
UNION ALL SELECT 'pkt_len_mean' AS feature, CAST(41 AS INTEGER) AS position, s41 AS std_dev FROM a
UNION ALL SELECT 'pkt_len_std' AS feature, CAST(42 AS INTEGER) AS position, s42 AS std_dev FROM a
UNION ALL SELECT 'pkt_len_var' AS feature, CAST(43 AS INTEGER) AS position, s43 AS std_dev FROM a
UNION ALL SELECT 'fin_flag_cnt' AS feature, CAST(44 AS INTEGER) AS position, s44 AS std_dev FROM a
UNION ALL SELECT 'syn_flag_cnt' AS feature, CAST(45 AS INTEGER) AS position, s45 AS std_dev FROM a
UNION ALL SELECT 'rst_flag_cnt' AS feature, CAST(46 AS INTEGER) AS position, s46 AS std_dev FROM a
UNION ALL SELECT 'psh_flag_cnt' AS feature, CAST(47 AS INTEGER) AS position, s47 AS std_dev FROM a
UNION ALL SELECT 'ack_flag_cnt' AS feature, CAST(48 AS INTEGER) AS position, s48 AS std_dev FROM a
UNION ALL SELECT 'urg_flag_cnt' AS feature, CAST(49 AS INTEGER) AS position, s49 AS std_dev FROM a
UNION ALL SELECT 'cwr_flag_count' AS feature, CAST(50 AS INTEGER) AS position, s50 AS std_dev FROM a
UNION ALL SELECT 'ece_flag_cnt' AS feature, CAST(51 AS INTEGER) AS position, s51 AS std_dev FROM a
UNION ALL SELECT 'down_up_ratio' AS feature, CAST(52 AS INTEGER) AS position, s52 AS std_dev FROM a
UNION ALL SELECT 'pkt_size_avg' AS feature, CAST(53 AS INTEGER) AS position, s53 AS std_dev FROM a
UNION ALL SELECT 'fwd_seg_size_avg' AS feature, CAST(54 AS INTEGER) AS position, s54 AS std_dev FROM a
UNION ALL SELECT 'fwd_byts_b_avg' AS feature, CAST(55 AS INTEGER) AS position, s55 AS std_dev FROM a
UNION ALL SELECT 'bwd_byts_b_avg' AS feature, CAST(56 AS INTEGER) AS position, s56 AS std_dev FROM a
UNION ALL SELECT 'subflow_fwd_pkts' AS feature, CAST(57 AS INTEGER) AS position, s57 AS std_dev FROM a
UNION ALL SELECT 'subflow_fwd_byts' AS feature, CAST(58 AS INTEGER) AS position, s58 AS std_dev FROM a
UNION ALL SELECT 'subflow_bwd_pkts' AS feature, CAST(59 AS INTEGER) AS position, s59 AS std_dev FROM a
UNION ALL SELECT 'subflow_bwd_byts' AS feature, CAST(60 AS INTEGER) AS position, s60 AS std_dev FROM a
UNION ALL SELECT 'init_fwd_win_byts' AS feature, CAST(61 AS INTEGER) AS position, s61 AS std_dev FROM a
UNION ALL SELECT 'init_bwd_win_byts' AS feature, CAST(62 AS INTEGER) AS position, s62 AS std_dev FROM a
UNION ALL SELECT 'fwd_act_data_pkts' AS feature, CAST(63 AS INTEGER) AS position, s63 AS std_dev FROM a
UNION ALL SELECT 'active_mean' AS feature, CAST(64 AS INTEGER) AS position, s64 AS std_dev FROM a
UNION ALL SELECT 'active_std' AS feature, CAST(65 AS INTEGER) AS position, s65 AS std_dev FROM a
UNION ALL SELECT 'active_max' AS feature, CAST(66 AS INTEGER) AS position, s66 AS std_dev FROM a
UNION ALL SELECT 'active_min' AS feature, CAST(67 AS INTEGER) AS position, s67 AS std_dev FROM a
UNION ALL SELECT 'idle_mean' AS feature, CAST(68 AS INTEGER) AS position, s68 AS std_dev FROM a
UNION ALL SELECT 'idle_std' AS feature, CAST(69 AS INTEGER) AS position, s69 AS std_dev FROM a
UNION ALL SELECT 'idle_max' AS feature, CAST(70 AS INTEGER) AS position, s70 AS std_dev FROM a
UNION ALL SELECT 'idle_min' AS feature, CAST(71 AS INTEGER) AS position, s71 AS std_dev FROM a
)
SELECT feature, position, std_dev, CASE WHEN std_dev <> 0 THEN 1.0 / std_dev ELSE 0.0 END AS factor FROM l
