-- Current alerts and incidents per host that is protected or was attacked.
WITH latest AS (
  SELECT * FROM alert_log
  QUALIFY row_number() OVER (PARTITION BY window_start, src_ip, dst_ip ORDER BY batch_id DESC, id DESC) = 1
), marked AS (
  SELECT *, max(window_end) OVER (PARTITION BY src_ip, dst_ip ORDER BY window_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
  FROM latest
), counted AS (
  SELECT dst_ip, count(*) AS windows,
         count_if(latest_end IS NULL OR window_start > latest_end + INTERVAL 300 SECOND) AS incidents,
         count(DISTINCT src_ip) AS sources, max(window_end) AS last_alert_at
  FROM marked GROUP BY dst_ip
), attacks AS (
  SELECT dst_ip, rule_attack_name FROM latest GROUP BY dst_ip, rule_attack_name
  QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, rule_attack_name) = 1
), known AS (
  SELECT host_ip, min(host_name) AS host_name, min(site) AS site, min(monitored) AS monitored
  FROM protected_hosts WHERE host_ip IS NOT NULL GROUP BY host_ip
), hosts AS (
  SELECT host_ip FROM known UNION SELECT dst_ip FROM latest
)
SELECT h.host_ip, host_name, site, monitored, coalesce(windows, 0) AS windows, coalesce(incidents, 0) AS incidents,
       coalesce(sources, 0) AS sources, last_alert_at, rule_attack_name AS main_attack
FROM hosts h LEFT JOIN known k ON k.host_ip = h.host_ip
LEFT JOIN counted c ON c.dst_ip IS NOT DISTINCT FROM h.host_ip
LEFT JOIN attacks a ON a.dst_ip IS NOT DISTINCT FROM h.host_ip
