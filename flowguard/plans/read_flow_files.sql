-- Typed flow rows of every complete data line of the accepted flow files, bound by position.
WITH h AS (
  SELECT file_name, string_split(content, chr(10)) AS lines FROM flow_csv_files
), acc AS (
  SELECT file_name, lines FROM h WHERE lines[1] IN ('src_ip,dst_ip,src_port,dst_port,protocol,timestamp,flow_duration,flow_byts_s,flow_pkts_s,fwd_pkts_s,bwd_pkts_s,tot_fwd_pkts,tot_bwd_pkts,totlen_fwd_pkts,totlen_bwd_pkts,fwd_pkt_len_max,fwd_pkt_len_min,fwd_pkt_len_mean,fwd_pkt_len_std,bwd_pkt_len_max,bwd_pkt_len_min,bwd_pkt_len_mean,bwd_pkt_len_std,pkt_len_max,pkt_len_min,pkt_len_mean,pkt_len_std,pkt_len_var,fwd_header_len,bwd_header_len,fwd_seg_size_min,fwd_act_data_pkts,flow_iat_mean,flow_iat_max,flow_iat_min,flow_iat_std,fwd_iat_tot,fwd_iat_max,fwd_iat_min,fwd_iat_mean,fwd_iat_std,bwd_iat_tot,bwd_iat_max,bwd_iat_min,bwd_iat_mean,bwd_iat_std,fwd_psh_flags,bwd_psh_flags,fwd_urg_flags,bwd_urg_flags,fin_flag_cnt,syn_flag_cnt,rst_flag_cnt,psh_flag_cnt,ack_flag_cnt,urg_flag_cnt,ece_flag_cnt,down_up_ratio,pkt_size_avg,init_fwd_win_byts,init_bwd_win_byts,active_max,active_min,active_mean,active_std,idle_max,idle_min,idle_mean,idle_std,fwd_byts_b_avg,fwd_pkts_b_avg,bwd_byts_b_avg,bwd_pkts_b_avg,fwd_blk_rate_avg,bwd_blk_rate_avg,fwd_seg_size_avg,bwd_seg_size_avg,cwr_flag_count,subflow_fwd_pkts,subflow_bwd_pkts,subflow_fwd_byts,subflow_bwd_byts', 'Src IP,Dst IP,src_port,Dst Port,Protocol,Timestamp,Flow Duration,Flow Byts/s,Flow Pkts/s,Fwd Pkts/s,Bwd Pkts/s,Tot Fwd Pkts,Tot Bwd Pkts,TotLen Fwd Pkts,TotLen Bwd Pkts,Fwd Pkt Len Max,Fwd Pkt Len Min,Fwd Pkt Len Mean,Fwd Pkt Len Std,Bwd Pkt Len Max,Bwd Pkt Len Min,Bwd Pkt Len Mean,Bwd Pkt Len Std,Pkt Len Max,Pkt Len Min,Pkt Len Mean,Pkt Len Std,Pkt Len Var,Fwd Header Len,Bwd Header Len,Fwd Seg Size Min,Fwd Act Data Pkts,Flow IAT Mean,Flow IAT Max,Flow IAT Min,Flow IAT Std,Fwd IAT Tot,Fwd IAT Max,Fwd IAT Min,Fwd IAT Mean,Fwd IAT Std,Bwd IAT Tot,Bwd IAT Max,Bwd IAT Min,Bwd IAT Mean,Bwd IAT Std,Fwd PSH Flags,Bwd PSH Flags,Fwd URG Flags,Bwd URG Flags,FIN Flag Cnt,SYN Flag Cnt,RST Flag Cnt,PSH Flag Cnt,ACK Flag Cnt,URG Flag Cnt,ECE Flag Cnt,Down/Up Ratio,Pkt Size Avg,Init Fwd Win Byts,Init Bwd Win Byts,Active Max,Active Min,Active Mean,Active Std,Idle Max,Idle Min,Idle Mean,Idle Std,Fwd Byts/b Avg,Fwd Pkts/b Avg,Bwd Byts/b Avg,Bwd Pkts/b Avg,Fwd Blk Rate Avg,Bwd Blk Rate Avg,Fwd Seg Size Avg,Bwd Seg Size Avg,CWE Flag Count,Subflow Fwd Pkts,Subflow Bwd Pkts,Subflow Fwd Byts,Subflow Bwd Byts')
), l AS (
  SELECT file_name, unnest(generate_series(1, len(lines) - 2)) AS line_no, lines FROM acc
), f AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, string_split(lines[line_no + 1], ',') AS v
  FROM l WHERE lines[line_no + 1] <> ''
)
SELECT file_name, line_no,
       nullif(v[1], '') AS src_ip,
       nullif(v[2], '') AS dst_ip,
       try_cast(v[3] AS INTEGER) AS src_port,
       try_cast(v[4] AS INTEGER) AS dst_port,
       try_cast(v[5] AS INTEGER) AS protocol,
       nullif(v[6], '') AS timestamp,
       try_cast(v[7] AS DOUBLE) AS flow_duration,
       try_cast(v[8] AS DOUBLE) AS flow_byts_s,
       try_cast(v[9] AS DOUBLE) AS flow_pkts_s,
       try_cast(v[10] AS DOUBLE) AS fwd_pkts_s,
       try_cast(v[11] AS DOUBLE) AS bwd_pkts_s,
       try_cast(v[12] AS DOUBLE) AS tot_fwd_pkts,
       try_cast(v[13] AS DOUBLE) AS tot_bwd_pkts,
       try_cast(v[14] AS DOUBLE) AS totlen_fwd_pkts,
       try_cast(v[15] AS DOUBLE) AS totlen_bwd_pkts,
       try_cast(v[16] AS DOUBLE) AS fwd_pkt_len_max,
       try_cast(v[17] AS DOUBLE) AS fwd_pkt_len_min,
       try_cast(v[18] AS DOUBLE) AS fwd_pkt_len_mean,
       try_cast(v[19] AS DOUBLE) AS fwd_pkt_len_std,
       try_cast(v[20] AS DOUBLE) AS bwd_pkt_len_max,
       try_cast(v[21] AS DOUBLE) AS bwd_pkt_len_min,
       try_cast(v[22] AS DOUBLE) AS bwd_pkt_len_mean,
       try_cast(v[23] AS DOUBLE) AS bwd_pkt_len_std,
       try_cast(v[24] AS DOUBLE) AS pkt_len_max,
       try_cast(v[25] AS DOUBLE) AS pkt_len_min,
       try_cast(v[26] AS DOUBLE) AS pkt_len_mean,
       try_cast(v[27] AS DOUBLE) AS pkt_len_std,
       try_cast(v[28] AS DOUBLE) AS pkt_len_var,
       try_cast(v[29] AS DOUBLE) AS fwd_header_len,
       try_cast(v[30] AS DOUBLE) AS bwd_header_len,
       try_cast(v[31] AS DOUBLE) AS fwd_seg_size_min,
       try_cast(v[32] AS DOUBLE) AS fwd_act_data_pkts,
       try_cast(v[33] AS DOUBLE) AS flow_iat_mean,
       try_cast(v[34] AS DOUBLE) AS flow_iat_max,
       try_cast(v[35] AS DOUBLE) AS flow_iat_min,
       try_cast(v[36] AS DOUBLE) AS flow_iat_std,
       try_cast(v[37] AS DOUBLE) AS fwd_iat_tot,
       try_cast(v[38] AS DOUBLE) AS fwd_iat_max,
       try_cast(v[39] AS DOUBLE) AS fwd_iat_min,
       try_cast(v[40] AS DOUBLE) AS fwd_iat_mean,
       try_cast(v[41] AS DOUBLE) AS fwd_iat_std,
       try_cast(v[42] AS DOUBLE) AS bwd_iat_tot,
       try_cast(v[43] AS DOUBLE) AS bwd_iat_max,
       try_cast(v[44] AS DOUBLE) AS bwd_iat_min,
       try_cast(v[45] AS DOUBLE) AS bwd_iat_mean,
       try_cast(v[46] AS DOUBLE) AS bwd_iat_std,
       try_cast(v[47] AS DOUBLE) AS fwd_psh_flags,
       try_cast(v[48] AS DOUBLE) AS bwd_psh_flags,
       try_cast(v[49] AS DOUBLE) AS fwd_urg_flags,
       try_cast(v[50] AS DOUBLE) AS bwd_urg_flags,
       try_cast(v[51] AS DOUBLE) AS fin_flag_cnt,
       try_cast(v[52] AS DOUBLE) AS syn_flag_cnt,
       try_cast(v[53] AS DOUBLE) AS rst_flag_cnt,
       try_cast(v[54] AS DOUBLE) AS psh_flag_cnt,
       try_cast(v[55] AS DOUBLE) AS ack_flag_cnt,
       try_cast(v[56] AS DOUBLE) AS urg_flag_cnt,
       try_cast(v[57] AS DOUBLE) AS ece_flag_cnt,
       try_cast(v[58] AS DOUBLE) AS down_up_ratio,
       try_cast(v[59] AS DOUBLE) AS pkt_size_avg,
       try_cast(v[60] AS DOUBLE) AS init_fwd_win_byts,
       try_cast(v[61] AS DOUBLE) AS init_bwd_win_byts,
       try_cast(v[62] AS DOUBLE) AS active_max,
       try_cast(v[63] AS DOUBLE) AS active_min,
       try_cast(v[64] AS DOUBLE) AS active_mean,
       try_cast(v[65] AS DOUBLE) AS active_std,
       try_cast(v[66] AS DOUBLE) AS idle_max,
       try_cast(v[67] AS DOUBLE) AS idle_min,
       try_cast(v[68] AS DOUBLE) AS idle_mean,
       try_cast(v[69] AS DOUBLE) AS idle_std,
       try_cast(v[70] AS DOUBLE) AS fwd_byts_b_avg,
       try_cast(v[71] AS DOUBLE) AS fwd_pkts_b_avg,
       try_cast(v[72] AS DOUBLE) AS bwd_byts_b_avg,
       try_cast(v[73] AS DOUBLE) AS bwd_pkts_b_avg,
       try_cast(v[74] AS DOUBLE) AS fwd_blk_rate_avg,
       try_cast(v[75] AS DOUBLE) AS bwd_blk_rate_avg,
       try_cast(v[76] AS DOUBLE) AS fwd_seg_size_avg,
       try_cast(v[77] AS DOUBLE) AS bwd_seg_size_avg,
       try_cast(v[78] AS DOUBLE) AS cwr_flag_count,
       try_cast(v[79] AS DOUBLE) AS subflow_fwd_pkts,
       try_cast(v[80] AS DOUBLE) AS subflow_bwd_pkts,
       try_cast(v[81] AS DOUBLE) AS subflow_fwd_byts,
       try_cast(v[82] AS DOUBLE) AS subflow_bwd_byts
FROM f
