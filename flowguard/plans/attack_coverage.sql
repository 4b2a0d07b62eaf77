-- Per attack label, the windows that the rules name correctly, under another name, or miss.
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
  SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
         CAST(count(*) AS BIGINT) AS flow_count, CAST(sum(pkts) AS BIGINT) AS pkt_count,
         CAST(count(DISTINCT port) AS BIGINT) AS unique_dst_ports,
         CAST(count_if(port IN (80, 443, 8080)) AS BIGINT) AS http_flows,
         CAST(count_if(proto = 17) AS BIGINT) AS udp_flows,
         CAST(count_if(port = 21) AS BIGINT) AS ftp_flows,
         CAST(count_if(port = 22) AS BIGINT) AS ssh_flows,
         CAST(count_if(label = 'Bot') AS BIGINT) AS bot_votes,
         CAST(count_if(label = 'Web_Attack_Brute_Force') AS BIGINT) AS web_bf_votes,
         CAST(count_if(label = 'Web_Attack_XSS') AS BIGINT) AS web_xss_votes,
         CAST(count_if(label = 'Web_Attack_SQL_Injection') AS BIGINT) AS web_sql_votes,
         CAST(count_if(label = 'Infiltration') AS BIGINT) AS infiltration_votes,
         CAST(count_if(label = 'Heartbleed') AS BIGINT) AS heartbleed_votes
  FROM w GROUP BY window_start, src_ip, dst_ip
),
r AS (
  SELECT *, CASE WHEN heartbleed_votes >= 1 THEN 'Heartbleed'
                 WHEN infiltration_votes >= 2 THEN 'Infiltration'
                 WHEN web_sql_votes >= 5 THEN 'Web_Attack_SQL_Injection'
                 WHEN web_xss_votes >= 5 THEN 'Web_Attack_XSS'
                 WHEN web_bf_votes >= 5 THEN 'Web_Attack_Brute_Force'
                 WHEN bot_votes >= 5 THEN 'Bot'
                 WHEN unique_dst_ports >= 50 THEN 'PortScan'
                 WHEN flow_count >= 200 OR pkt_count >= 1000 THEN 'DoS_HighRate'
                 ELSE 'BENIGN' END AS rule_attack_name
  FROM s
), attacked AS (
  SELECT window_start, src_ip, dst_ip, label, count(*) AS n FROM w WHERE label <> 'BENIGN'
  GROUP BY window_start, src_ip, dst_ip, label
), named AS (
  SELECT a.label, a.n, r.rule_attack_name AS outcome
  FROM attacked a JOIN r ON a.window_start = r.window_start AND a.dst_ip = r.dst_ip
                        AND a.src_ip IS NOT DISTINCT FROM r.src_ip
)
SELECT label, CAST(coalesce(sum(n), 0) AS BIGINT) AS flows, count(n) AS windows,
       CAST(count_if(outcome = label) AS BIGINT) AS same_name,
       CAST(count_if(outcome <> label AND outcome <> 'BENIGN') AS BIGINT) AS other_name,
       CAST(count_if(outcome = 'BENIGN') AS BIGINT) AS missed,
       CAST(coalesce(sum(n) FILTER (outcome = 'BENIGN'), 0) AS BIGINT) AS missed_flows
FROM (SELECT DISTINCT label FROM labeled_flows WHERE label <> 'BENIGN') LEFT JOIN named USING (label)
GROUP BY label
