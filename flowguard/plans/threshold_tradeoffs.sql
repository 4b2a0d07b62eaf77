-- Attacked and other windows at or above each value of the volume counters.
WITH targets AS (
  SELECT host_ip FROM protected_hosts WHERE role = 'target' AND monitored
), f AS (
  SELECT src_ip, dst_ip, label,
         CASE WHEN dst_port IS NOT NULL AND NOT isnan(dst_port) AND NOT isinf(dst_port)
              THEN CAST(trunc(dst_port) AS INTEGER) ELSE 0 END AS port,
         CASE WHEN protocol IS NOT NULL AND NOT isnan(protocol) AND NOT isinf(protocol)
              THEN CAST(trunc(protocol) AS INTEGER) ELSE 0 END AS proto,
         CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)
              THEN CAST(floor(tot_fwd_pkts) AS BIGINT) ELSE 0 END
       + CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)
              THEN CAST(floor(tot_bwd_pkts) AS BIGINT) ELSE 0 END AS pkts,
  CASE
    WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}') THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP)
  END AS ts
  FROM labeled_flows WHERE dst_ip IN (SELECT host_ip FROM targets)
), w AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start
  FROM f WHERE ts IS NOT NULL
), s AS (
  SELECT count(*) AS flow_count, sum(pkts) AS pkt_count, count(DISTINCT port) AS unique_dst_ports,
         coalesce(bool_or(label != 'BENIGN'), false) AS attacked
  FROM w WHERE src_ip IS NOT NULL GROUP BY window_start, src_ip, dst_ip
), v AS (
  SELECT 'unique_dst_ports' AS counter, unique_dst_ports AS n, attacked FROM s
  UNION ALL SELECT 'flow_count', flow_count, attacked FROM s
  UNION ALL SELECT 'pkt_count', pkt_count, attacked FROM s
), own(counter, n) AS (VALUES ('unique_dst_ports', 50), ('flow_count', 200), ('pkt_count', 1000)),
t AS (
  SELECT counter, n FROM v UNION SELECT counter, n FROM own
)
SELECT t.counter, CAST(t.n AS BIGINT) AS threshold, (t.counter, t.n) IN (SELECT (counter, n) FROM own) AS current,
       coalesce(count_if(v.attacked), 0) AS caught, coalesce(count_if(NOT v.attacked), 0) AS false_alarms
FROM t LEFT JOIN v ON v.counter = t.counter AND v.n >= t.n GROUP BY t.counter, t.n
