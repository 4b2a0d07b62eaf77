-- Current alerts of a host pair merged into incidents that lie more than 300 s apart.
WITH latest AS (
  SELECT * FROM alert_log
  QUALIFY row_number() OVER (PARTITION BY window_start, src_ip, dst_ip ORDER BY batch_id DESC, id DESC) = 1
), marked AS (
  SELECT *, max(window_end) OVER (PARTITION BY src_ip, dst_ip ORDER BY window_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
  FROM latest
), numbered AS (
  SELECT *, sum(CASE WHEN window_start > latest_end + INTERVAL 300 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY src_ip, dst_ip ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS incident
  FROM marked
)
SELECT src_ip, dst_ip, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
       CAST(sum(flow_count) AS BIGINT) AS flows, CAST(sum(coalesce(pkt_count, 0)) AS BIGINT) AS packets,
       count(DISTINCT rule_attack_name) AS attack_names,
       first(rule_attack_name ORDER BY rule_label_id DESC, rule_attack_name) AS main_attack
FROM numbered GROUP BY src_ip, dst_ip, incident
