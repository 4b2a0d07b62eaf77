-- One row per group equal in all but id and insert time: the one with the smallest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id, window_start, window_end, src_ip, dst_ip, rule_label_id,
                 rule_attack_name, flow_count, pkt_count, unique_dst_ports, http_flows,
                 udp_flows, ftp_flows, ssh_flows, bot_votes, web_bf_votes, web_xss_votes,
                 web_sql_votes, infiltration_votes, heartbleed_votes
    ORDER BY id) AS rn
  FROM alert_log
) WHERE rn = 1
