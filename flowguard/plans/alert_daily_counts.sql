-- Daily counts per attack name over the current alerts.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, src_ip, dst_ip
                                 ORDER BY batch_id DESC, id DESC) AS rn
    FROM alert_log
  ) WHERE rn = 1
)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, rule_attack_name,
       CAST(count(*) AS BIGINT) AS windows, CAST(count(DISTINCT src_ip) AS BIGINT) AS sources,
       CAST(count(DISTINCT dst_ip) AS BIGINT) AS targets, CAST(sum(flow_count) AS BIGINT) AS flows
FROM cur GROUP BY ALL
