-- Per alerted window: rows, batches, retries, first and last label.
WITH d AS (
  SELECT window_start, src_ip, dst_ip, count(*) AS n FROM (
    SELECT DISTINCT batch_id, window_start, window_end, src_ip, dst_ip, rule_label_id,
           rule_attack_name, flow_count, pkt_count, unique_dst_ports, http_flows, udp_flows,
           ftp_flows, ssh_flows, bot_votes, web_bf_votes, web_xss_votes, web_sql_votes,
           infiltration_votes, heartbleed_votes
    FROM alert_log) GROUP BY ALL
), g AS (
  SELECT window_start, src_ip, dst_ip, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
         arg_min(rule_attack_name, id) AS first_label,
         arg_max(rule_attack_name, (batch_id, id)) AS last_label
  FROM alert_log GROUP BY ALL
)
SELECT g.window_start, g.src_ip, g.dst_ip, rows, batches, CAST(rows - d.n AS BIGINT) AS retries,
       first_label, last_label, first_label <> last_label AS label_changed
FROM g JOIN d USING (window_start, src_ip, dst_ip)
