-- The 20 alerts with the largest id, newest first.
SELECT id, window_start, src_ip, dst_ip, rule_attack_name, flow_count, pkt_count
FROM alert_log ORDER BY id DESC LIMIT 20
