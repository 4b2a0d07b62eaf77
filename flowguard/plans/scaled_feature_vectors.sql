-- Each training row's 72 features in model order, raw and divided by their sample deviation.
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
)
SELECT label, [CASE WHEN dst_port IS NOT NULL AND NOT isnan(dst_port) AND NOT isinf(dst_port) THEN dst_port ELSE 0.0 END, CASE WHEN protocol IS NOT NULL AND NOT isnan(protocol) AND NOT isinf(protocol) THEN protocol ELSE 0.0 END, CASE WHEN flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration) THEN flow_duration ELSE 0.0 END, CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts) THEN tot_fwd_pkts ELSE 0.0 END, CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts) THEN tot_bwd_pkts ELSE 0.0 END, CASE WHEN totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts) THEN totlen_fwd_pkts ELSE 0.0 END, CASE WHEN totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts) THEN totlen_bwd_pkts ELSE 0.0 END, CASE WHEN fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max) THEN fwd_pkt_len_max ELSE 0.0 END, CASE WHEN fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min) THEN fwd_pkt_len_min ELSE 0.0 END, CASE WHEN fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean) THEN fwd_pkt_len_mean ELSE 0.0 END, CASE WHEN fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std) THEN fwd_pkt_len_std ELSE 0.0 END, CASE WHEN bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max) THEN bwd_pkt_len_max ELSE 0.0 END, CASE WHEN bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min) THEN bwd_pkt_len_min ELSE 0.0 END, CASE WHEN bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean) THEN bwd_pkt_len_mean ELSE 0.0 END, CASE WHEN bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std) THEN bwd_pkt_len_std ELSE 0.0 END, CASE WHEN flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s) THEN flow_byts_s ELSE 0.0 END, CASE WHEN flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s) THEN flow_pkts_s ELSE 0.0 END, CASE WHEN flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean) THEN flow_iat_mean ELSE 0.0 END, CASE WHEN flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std) THEN flow_iat_std ELSE 0.0 END, CASE WHEN flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max) THEN flow_iat_max ELSE 0.0 END, CASE WHEN flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min) THEN flow_iat_min ELSE 0.0 END, CASE WHEN fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot) THEN fwd_iat_tot ELSE 0.0 END, CASE WHEN fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean) THEN fwd_iat_mean ELSE 0.0 END, CASE WHEN fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std) THEN fwd_iat_std ELSE 0.0 END, CASE WHEN fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max) THEN fwd_iat_max ELSE 0.0 END, CASE WHEN fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min) THEN fwd_iat_min ELSE 0.0 END, CASE WHEN bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot) THEN bwd_iat_tot ELSE 0.0 END, CASE WHEN bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean) THEN bwd_iat_mean ELSE 0.0 END, CASE WHEN bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std) THEN bwd_iat_std ELSE 0.0 END, CASE WHEN bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max) THEN bwd_iat_max ELSE 0.0 END, CASE WHEN bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min) THEN bwd_iat_min ELSE 0.0 END, CASE WHEN fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags) THEN fwd_psh_flags ELSE 0.0 END, CASE WHEN bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags) THEN bwd_psh_flags ELSE 0.0 END, CASE WHEN fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags) THEN fwd_urg_flags ELSE 0.0 END, CASE WHEN bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags) THEN bwd_urg_flags ELSE 0.0 END, CASE WHEN fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len) THEN fwd_header_len ELSE 0.0 END, CASE WHEN bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len) THEN bwd_header_len ELSE 0.0 END, CASE WHEN fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s) THEN fwd_pkts_s ELSE 0.0 END, CASE WHEN bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s) THEN bwd_pkts_s ELSE 0.0 END, CASE WHEN pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min) THEN pkt_len_min ELSE 0.0 END, CASE WHEN pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max) THEN pkt_len_max ELSE 0.0 END, CASE WHEN pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean) THEN pkt_len_mean ELSE 0.0 END, CASE WHEN pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std) THEN pkt_len_std ELSE 0.0 END, CASE WHEN pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var) THEN pkt_len_var ELSE 0.0 END, CASE WHEN fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt) THEN fin_flag_cnt ELSE 0.0 END, CASE WHEN syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt) THEN syn_flag_cnt ELSE 0.0 END, CASE WHEN rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt) THEN rst_flag_cnt ELSE 0.0 END, CASE WHEN psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt) THEN psh_flag_cnt ELSE 0.0 END, CASE WHEN ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt) THEN ack_flag_cnt ELSE 0.0 END, CASE WHEN urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt) THEN urg_flag_cnt ELSE 0.0 END, CASE WHEN cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count) THEN cwr_flag_count ELSE 0.0 END, CASE WHEN ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt) THEN ece_flag_cnt ELSE 0.0 END, CASE WHEN down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio) THEN down_up_ratio ELSE 0.0 END, CASE WHEN pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg) THEN pkt_size_avg ELSE 0.0 END, CASE WHEN fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg) THEN fwd_seg_size_avg ELSE 0.0 END, CASE WHEN fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg) THEN fwd_byts_b_avg ELSE 0.0 END, CASE WHEN bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg) THEN bwd_byts_b_avg ELSE 0.0 END, CASE WHEN subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts) THEN subflow_fwd_pkts ELSE 0.0 END, CASE WHEN subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts) THEN subflow_fwd_byts ELSE 0.0 END, CASE WHEN subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts) THEN subflow_bwd_pkts ELSE 0.0 END, CASE WHEN subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts) THEN subflow_bwd_byts ELSE 0.0 END, CASE WHEN init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts) THEN init_fwd_win_byts ELSE 0.0 END, CASE WHEN init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts) THEN init_bwd_win_byts ELSE 0.0 END, CASE WHEN fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts) THEN fwd_act_data_pkts ELSE 0.0 END, CASE WHEN active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean) THEN active_mean ELSE 0.0 END, CASE WHEN active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std) THEN active_std ELSE 0.0 END, CASE WHEN active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max) THEN active_max ELSE 0.0 END, CASE WHEN active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min) THEN active_min ELSE 0.0 END, CASE WHEN idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean) THEN idle_mean ELSE 0.0 END, CASE WHEN idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std) THEN idle_std ELSE 0.0 END, CASE WHEN idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max) THEN idle_max ELSE 0.0 END, CASE WHEN idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min) THEN idle_min ELSE 0.0 END] AS features_raw,
       [CASE WHEN dst_port IS NOT NULL AND NOT isnan(dst_port) AND NOT isinf(dst_port) THEN dst_port ELSE 0.0 END * CASE WHEN s0 <> 0 THEN 1.0 / s0 ELSE 0.0 END, CASE WHEN protocol IS NOT NULL AND NOT isnan(protocol) AND NOT isinf(protocol) THEN protocol ELSE 0.0 END * CASE WHEN s1 <> 0 THEN 1.0 / s1 ELSE 0.0 END, CASE WHEN flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration) THEN flow_duration ELSE 0.0 END * CASE WHEN s2 <> 0 THEN 1.0 / s2 ELSE 0.0 END, CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts) THEN tot_fwd_pkts ELSE 0.0 END * CASE WHEN s3 <> 0 THEN 1.0 / s3 ELSE 0.0 END, CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts) THEN tot_bwd_pkts ELSE 0.0 END * CASE WHEN s4 <> 0 THEN 1.0 / s4 ELSE 0.0 END, CASE WHEN totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts) THEN totlen_fwd_pkts ELSE 0.0 END * CASE WHEN s5 <> 0 THEN 1.0 / s5 ELSE 0.0 END, CASE WHEN totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts) THEN totlen_bwd_pkts ELSE 0.0 END * CASE WHEN s6 <> 0 THEN 1.0 / s6 ELSE 0.0 END, CASE WHEN fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max) THEN fwd_pkt_len_max ELSE 0.0 END * CASE WHEN s7 <> 0 THEN 1.0 / s7 ELSE 0.0 END, CASE WHEN fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min) THEN fwd_pkt_len_min ELSE 0.0 END * CASE WHEN s8 <> 0 THEN 1.0 / s8 ELSE 0.0 END, CASE WHEN fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean) THEN fwd_pkt_len_mean ELSE 0.0 END * CASE WHEN s9 <> 0 THEN 1.0 / s9 ELSE 0.0 END, CASE WHEN fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std) THEN fwd_pkt_len_std ELSE 0.0 END * CASE WHEN s10 <> 0 THEN 1.0 / s10 ELSE 0.0 END, CASE WHEN bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max) THEN bwd_pkt_len_max ELSE 0.0 END * CASE WHEN s11 <> 0 THEN 1.0 / s11 ELSE 0.0 END, CASE WHEN bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min) THEN bwd_pkt_len_min ELSE 0.0 END * CASE WHEN s12 <> 0 THEN 1.0 / s12 ELSE 0.0 END, CASE WHEN bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean) THEN bwd_pkt_len_mean ELSE 0.0 END * CASE WHEN s13 <> 0 THEN 1.0 / s13 ELSE 0.0 END, CASE WHEN bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std) THEN bwd_pkt_len_std ELSE 0.0 END * CASE WHEN s14 <> 0 THEN 1.0 / s14 ELSE 0.0 END, CASE WHEN flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s) THEN flow_byts_s ELSE 0.0 END * CASE WHEN s15 <> 0 THEN 1.0 / s15 ELSE 0.0 END, CASE WHEN flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s) THEN flow_pkts_s ELSE 0.0 END * CASE WHEN s16 <> 0 THEN 1.0 / s16 ELSE 0.0 END, CASE WHEN flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean) THEN flow_iat_mean ELSE 0.0 END * CASE WHEN s17 <> 0 THEN 1.0 / s17 ELSE 0.0 END, CASE WHEN flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std) THEN flow_iat_std ELSE 0.0 END * CASE WHEN s18 <> 0 THEN 1.0 / s18 ELSE 0.0 END, CASE WHEN flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max) THEN flow_iat_max ELSE 0.0 END * CASE WHEN s19 <> 0 THEN 1.0 / s19 ELSE 0.0 END, CASE WHEN flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min) THEN flow_iat_min ELSE 0.0 END * CASE WHEN s20 <> 0 THEN 1.0 / s20 ELSE 0.0 END, CASE WHEN fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot) THEN fwd_iat_tot ELSE 0.0 END * CASE WHEN s21 <> 0 THEN 1.0 / s21 ELSE 0.0 END, CASE WHEN fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean) THEN fwd_iat_mean ELSE 0.0 END * CASE WHEN s22 <> 0 THEN 1.0 / s22 ELSE 0.0 END, CASE WHEN fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std) THEN fwd_iat_std ELSE 0.0 END * CASE WHEN s23 <> 0 THEN 1.0 / s23 ELSE 0.0 END, CASE WHEN fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max) THEN fwd_iat_max ELSE 0.0 END * CASE WHEN s24 <> 0 THEN 1.0 / s24 ELSE 0.0 END, CASE WHEN fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min) THEN fwd_iat_min ELSE 0.0 END * CASE WHEN s25 <> 0 THEN 1.0 / s25 ELSE 0.0 END, CASE WHEN bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot) THEN bwd_iat_tot ELSE 0.0 END * CASE WHEN s26 <> 0 THEN 1.0 / s26 ELSE 0.0 END, CASE WHEN bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean) THEN bwd_iat_mean ELSE 0.0 END * CASE WHEN s27 <> 0 THEN 1.0 / s27 ELSE 0.0 END, CASE WHEN bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std) THEN bwd_iat_std ELSE 0.0 END * CASE WHEN s28 <> 0 THEN 1.0 / s28 ELSE 0.0 END, CASE WHEN bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max) THEN bwd_iat_max ELSE 0.0 END * CASE WHEN s29 <> 0 THEN 1.0 / s29 ELSE 0.0 END, CASE WHEN bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min) THEN bwd_iat_min ELSE 0.0 END * CASE WHEN s30 <> 0 THEN 1.0 / s30 ELSE 0.0 END, CASE WHEN fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags) THEN fwd_psh_flags ELSE 0.0 END * CASE WHEN s31 <> 0 THEN 1.0 / s31 ELSE 0.0 END, CASE WHEN bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags) THEN bwd_psh_flags ELSE 0.0 END * CASE WHEN s32 <> 0 THEN 1.0 / s32 ELSE 0.0 END, CASE WHEN fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags) THEN fwd_urg_flags ELSE 0.0 END * CASE WHEN s33 <> 0 THEN 1.0 / s33 ELSE 0.0 END, CASE WHEN bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags) THEN bwd_urg_flags ELSE 0.0 END * CASE WHEN s34 <> 0 THEN 1.0 / s34 ELSE 0.0 END, CASE WHEN fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len) THEN fwd_header_len ELSE 0.0 END * CASE WHEN s35 <> 0 THEN 1.0 / s35 ELSE 0.0 END, CASE WHEN bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len) THEN bwd_header_len ELSE 0.0 END * CASE WHEN s36 <> 0 THEN 1.0 / s36 ELSE 0.0 END, CASE WHEN fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s) THEN fwd_pkts_s ELSE 0.0 END * CASE WHEN s37 <> 0 THEN 1.0 / s37 ELSE 0.0 END, CASE WHEN bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s) THEN bwd_pkts_s ELSE 0.0 END * CASE WHEN s38 <> 0 THEN 1.0 / s38 ELSE 0.0 END, CASE WHEN pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min) THEN pkt_len_min ELSE 0.0 END * CASE WHEN s39 <> 0 THEN 1.0 / s39 ELSE 0.0 END, CASE WHEN pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max) THEN pkt_len_max ELSE 0.0 END * CASE WHEN s40 <> 0 THEN 1.0 / s40 ELSE 0.0 END, CASE WHEN pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean) THEN pkt_len_mean ELSE 0.0 END * CASE WHEN s41 <> 0 THEN 1.0 / s41 ELSE 0.0 END, CASE WHEN pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std) THEN pkt_len_std ELSE 0.0 END * CASE WHEN s42 <> 0 THEN 1.0 / s42 ELSE 0.0 END, CASE WHEN pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var) THEN pkt_len_var ELSE 0.0 END * CASE WHEN s43 <> 0 THEN 1.0 / s43 ELSE 0.0 END, CASE WHEN fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt) THEN fin_flag_cnt ELSE 0.0 END * CASE WHEN s44 <> 0 THEN 1.0 / s44 ELSE 0.0 END, CASE WHEN syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt) THEN syn_flag_cnt ELSE 0.0 END * CASE WHEN s45 <> 0 THEN 1.0 / s45 ELSE 0.0 END, CASE WHEN rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt) THEN rst_flag_cnt ELSE 0.0 END * CASE WHEN s46 <> 0 THEN 1.0 / s46 ELSE 0.0 END, CASE WHEN psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt) THEN psh_flag_cnt ELSE 0.0 END * CASE WHEN s47 <> 0 THEN 1.0 / s47 ELSE 0.0 END, CASE WHEN ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt) THEN ack_flag_cnt ELSE 0.0 END * CASE WHEN s48 <> 0 THEN 1.0 / s48 ELSE 0.0 END, CASE WHEN urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt) THEN urg_flag_cnt ELSE 0.0 END * CASE WHEN s49 <> 0 THEN 1.0 / s49 ELSE 0.0 END, CASE WHEN cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count) THEN cwr_flag_count ELSE 0.0 END * CASE WHEN s50 <> 0 THEN 1.0 / s50 ELSE 0.0 END, CASE WHEN ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt) THEN ece_flag_cnt ELSE 0.0 END * CASE WHEN s51 <> 0 THEN 1.0 / s51 ELSE 0.0 END, CASE WHEN down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio) THEN down_up_ratio ELSE 0.0 END * CASE WHEN s52 <> 0 THEN 1.0 / s52 ELSE 0.0 END, CASE WHEN pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg) THEN pkt_size_avg ELSE 0.0 END * CASE WHEN s53 <> 0 THEN 1.0 / s53 ELSE 0.0 END, CASE WHEN fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg) THEN fwd_seg_size_avg ELSE 0.0 END * CASE WHEN s54 <> 0 THEN 1.0 / s54 ELSE 0.0 END, CASE WHEN fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg) THEN fwd_byts_b_avg ELSE 0.0 END * CASE WHEN s55 <> 0 THEN 1.0 / s55 ELSE 0.0 END, CASE WHEN bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg) THEN bwd_byts_b_avg ELSE 0.0 END * CASE WHEN s56 <> 0 THEN 1.0 / s56 ELSE 0.0 END, CASE WHEN subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts) THEN subflow_fwd_pkts ELSE 0.0 END * CASE WHEN s57 <> 0 THEN 1.0 / s57 ELSE 0.0 END, CASE WHEN subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts) THEN subflow_fwd_byts ELSE 0.0 END * CASE WHEN s58 <> 0 THEN 1.0 / s58 ELSE 0.0 END, CASE WHEN subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts) THEN subflow_bwd_pkts ELSE 0.0 END * CASE WHEN s59 <> 0 THEN 1.0 / s59 ELSE 0.0 END, CASE WHEN subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts) THEN subflow_bwd_byts ELSE 0.0 END * CASE WHEN s60 <> 0 THEN 1.0 / s60 ELSE 0.0 END, CASE WHEN init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts) THEN init_fwd_win_byts ELSE 0.0 END * CASE WHEN s61 <> 0 THEN 1.0 / s61 ELSE 0.0 END, CASE WHEN init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts) THEN init_bwd_win_byts ELSE 0.0 END * CASE WHEN s62 <> 0 THEN 1.0 / s62 ELSE 0.0 END, CASE WHEN fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts) THEN fwd_act_data_pkts ELSE 0.0 END * CASE WHEN s63 <> 0 THEN 1.0 / s63 ELSE 0.0 END, CASE WHEN active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean) THEN active_mean ELSE 0.0 END * CASE WHEN s64 <> 0 THEN 1.0 / s64 ELSE 0.0 END, CASE WHEN active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std) THEN active_std ELSE 0.0 END * CASE WHEN s65 <> 0 THEN 1.0 / s65 ELSE 0.0 END, CASE WHEN active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max) THEN active_max ELSE 0.0 END * CASE WHEN s66 <> 0 THEN 1.0 / s66 ELSE 0.0 END, CASE WHEN active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min) THEN active_min ELSE 0.0 END * CASE WHEN s67 <> 0 THEN 1.0 / s67 ELSE 0.0 END, CASE WHEN idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean) THEN idle_mean ELSE 0.0 END * CASE WHEN s68 <> 0 THEN 1.0 / s68 ELSE 0.0 END, CASE WHEN idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std) THEN idle_std ELSE 0.0 END * CASE WHEN s69 <> 0 THEN 1.0 / s69 ELSE 0.0 END, CASE WHEN idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max) THEN idle_max ELSE 0.0 END * CASE WHEN s70 <> 0 THEN 1.0 / s70 ELSE 0.0 END, CASE WHEN idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min) THEN idle_min ELSE 0.0 END * CASE WHEN s71 <> 0 THEN 1.0 / s71 ELSE 0.0 END] AS features
FROM labeled_flows, a
