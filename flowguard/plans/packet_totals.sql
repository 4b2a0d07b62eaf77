-- Per flow packet total as floor(forward) + floor(backward), non-finite counted as 0.
SELECT flow_id,
       CASE WHEN tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)
            THEN CAST(floor(tot_fwd_pkts) AS BIGINT) ELSE 0 END
     + CASE WHEN tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)
            THEN CAST(floor(tot_bwd_pkts) AS BIGINT) ELSE 0 END AS pkt_total
FROM flow_records
