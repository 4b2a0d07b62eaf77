-- Model-free rules (port scan, then high rate) over the window counters; alerts with a source.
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
), s AS (
  SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
         CAST(count(*) AS BIGINT) AS flow_count, CAST(sum(pkts) AS BIGINT) AS pkt_count,
         CAST(count(DISTINCT port) AS BIGINT) AS unique_dst_ports,
         CAST(count_if(port IN (80, 443, 8080)) AS BIGINT) AS http_flows,
         CAST(count_if(proto = 17) AS BIGINT) AS udp_flows,
         CAST(count_if(port = 21) AS BIGINT) AS ftp_flows,
         CAST(count_if(port = 22) AS BIGINT) AS ssh_flows
  FROM w GROUP BY window_start, src_ip, dst_ip
), r AS (
  SELECT *, CASE WHEN unique_dst_ports >= 50 THEN 'PortScan'
                 WHEN flow_count >= 200 OR pkt_count >= 1000 THEN 'DoS_HighRate'
                 ELSE 'BENIGN' END AS rule_attack_name
  FROM s
)
SELECT window_start, window_end, src_ip, dst_ip,
       CAST(CASE rule_attack_name WHEN 'PortScan' THEN 2 ELSE 1 END AS INTEGER) AS rule_label_id,
       rule_attack_name, flow_count, pkt_count, unique_dst_ports,
       http_flows, udp_flows, ftp_flows, ssh_flows,
       CAST(0 AS BIGINT) AS bot_votes, CAST(0 AS BIGINT) AS web_bf_votes,
       CAST(0 AS BIGINT) AS web_xss_votes, CAST(0 AS BIGINT) AS web_sql_votes,
       CAST(0 AS BIGINT) AS infiltration_votes, CAST(0 AS BIGINT) AS heartbleed_votes
FROM r WHERE rule_attack_name <> 'BENIGN' AND src_ip IS NOT NULL
