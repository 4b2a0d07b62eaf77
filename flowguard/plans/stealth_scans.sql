-- Sessions of a source with at least 50 endpoints, cut where it is silent for more than 300 s.
WITH targets AS (
  SELECT host_ip FROM protected_hosts WHERE role = 'target' AND monitored
), f AS (
  SELECT src_ip, dst_ip, coalesce(dst_port, 0) AS port, coalesce(protocol, 0) AS proto,
         CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)
              THEN CAST(floor(tot_fwd_pkts) AS BIGINT) ELSE 0 END
       + CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)
              THEN CAST(floor(tot_bwd_pkts) AS BIGINT) ELSE 0 END AS pkts,
  CASE
    WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}') THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP)
  END AS ts
  FROM flow_records WHERE dst_ip IN (SELECT host_ip FROM targets)
), w AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start
  FROM f WHERE ts IS NOT NULL
), marked AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY src_ip ORDER BY ts) + INTERVAL 300 SECOND AS is_new
  FROM w WHERE src_ip IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY src_ip ORDER BY ts) AS session FROM marked
), widest AS (
  SELECT src_ip, session, max(ports) AS window_ports FROM (
    SELECT src_ip, session, window_start, dst_ip, count(DISTINCT port) AS ports
    FROM numbered GROUP BY src_ip, session, window_start, dst_ip)
  GROUP BY src_ip, session
), totals AS (
  SELECT src_ip, session, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS flows,
         count(DISTINCT dst_ip) AS targets, count(DISTINCT (dst_ip, port)) AS endpoints
  FROM numbered GROUP BY src_ip, session HAVING count(DISTINCT (dst_ip, port)) >= 50
)
SELECT src_ip, started_at, ended_at, flows, targets, endpoints, window_ports, window_ports >= 50 AS reported
FROM totals JOIN widest USING (src_ip, session)
