-- NULL, NaN, infinite, negative and fractional counts per flow measurement column.
SELECT 'flow_duration' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_duration IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_duration), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_duration), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration)) AND flow_duration < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration)) AND flow_duration <> floor(flow_duration), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_duration IS NOT NULL AND NOT isnan(flow_duration) AND NOT isinf(flow_duration)) THEN flow_duration END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_byts_s' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_byts_s IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_byts_s), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_byts_s), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s)) AND flow_byts_s < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s)) AND flow_byts_s <> floor(flow_byts_s), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_byts_s IS NOT NULL AND NOT isnan(flow_byts_s) AND NOT isinf(flow_byts_s)) THEN flow_byts_s END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_pkts_s' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_pkts_s IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_pkts_s), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_pkts_s), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s)) AND flow_pkts_s < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s)) AND flow_pkts_s <> floor(flow_pkts_s), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_pkts_s IS NOT NULL AND NOT isnan(flow_pkts_s) AND NOT isinf(flow_pkts_s)) THEN flow_pkts_s END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkts_s' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkts_s IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkts_s), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkts_s), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s)) AND fwd_pkts_s < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s)) AND fwd_pkts_s <> floor(fwd_pkts_s), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkts_s IS NOT NULL AND NOT isnan(fwd_pkts_s) AND NOT isinf(fwd_pkts_s)) THEN fwd_pkts_s END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkts_s' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkts_s IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkts_s), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkts_s), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s)) AND bwd_pkts_s < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s)) AND bwd_pkts_s <> floor(bwd_pkts_s), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkts_s IS NOT NULL AND NOT isnan(bwd_pkts_s) AND NOT isinf(bwd_pkts_s)) THEN bwd_pkts_s END) AS max_value
FROM flow_records
UNION ALL
SELECT 'tot_fwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(tot_fwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(tot_fwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(tot_fwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)) AND tot_fwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)) AND tot_fwd_pkts <> floor(tot_fwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (tot_fwd_pkts IS NOT NULL AND NOT isnan(tot_fwd_pkts) AND NOT isinf(tot_fwd_pkts)) THEN tot_fwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'tot_bwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(tot_bwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(tot_bwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(tot_bwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)) AND tot_bwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)) AND tot_bwd_pkts <> floor(tot_bwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (tot_bwd_pkts IS NOT NULL AND NOT isnan(tot_bwd_pkts) AND NOT isinf(tot_bwd_pkts)) THEN tot_bwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'totlen_fwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(totlen_fwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(totlen_fwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(totlen_fwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts)) AND totlen_fwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts)) AND totlen_fwd_pkts <> floor(totlen_fwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (totlen_fwd_pkts IS NOT NULL AND NOT isnan(totlen_fwd_pkts) AND NOT isinf(totlen_fwd_pkts)) THEN totlen_fwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'totlen_bwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(totlen_bwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(totlen_bwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(totlen_bwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts)) AND totlen_bwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts)) AND totlen_bwd_pkts <> floor(totlen_bwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (totlen_bwd_pkts IS NOT NULL AND NOT isnan(totlen_bwd_pkts) AND NOT isinf(totlen_bwd_pkts)) THEN totlen_bwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkt_len_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkt_len_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkt_len_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkt_len_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max)) AND fwd_pkt_len_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max)) AND fwd_pkt_len_max <> floor(fwd_pkt_len_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkt_len_max IS NOT NULL AND NOT isnan(fwd_pkt_len_max) AND NOT isinf(fwd_pkt_len_max)) THEN fwd_pkt_len_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkt_len_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkt_len_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkt_len_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkt_len_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min)) AND fwd_pkt_len_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min)) AND fwd_pkt_len_min <> floor(fwd_pkt_len_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkt_len_min IS NOT NULL AND NOT isnan(fwd_pkt_len_min) AND NOT isinf(fwd_pkt_len_min)) THEN fwd_pkt_len_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkt_len_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkt_len_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkt_len_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkt_len_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean)) AND fwd_pkt_len_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean)) AND fwd_pkt_len_mean <> floor(fwd_pkt_len_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean) AND NOT isinf(fwd_pkt_len_mean)) THEN fwd_pkt_len_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkt_len_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkt_len_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkt_len_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkt_len_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std)) AND fwd_pkt_len_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std)) AND fwd_pkt_len_std <> floor(fwd_pkt_len_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkt_len_std IS NOT NULL AND NOT isnan(fwd_pkt_len_std) AND NOT isinf(fwd_pkt_len_std)) THEN fwd_pkt_len_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkt_len_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkt_len_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkt_len_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkt_len_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max)) AND bwd_pkt_len_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max)) AND bwd_pkt_len_max <> floor(bwd_pkt_len_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkt_len_max IS NOT NULL AND NOT isnan(bwd_pkt_len_max) AND NOT isinf(bwd_pkt_len_max)) THEN bwd_pkt_len_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkt_len_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkt_len_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkt_len_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkt_len_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min)) AND bwd_pkt_len_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min)) AND bwd_pkt_len_min <> floor(bwd_pkt_len_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkt_len_min IS NOT NULL AND NOT isnan(bwd_pkt_len_min) AND NOT isinf(bwd_pkt_len_min)) THEN bwd_pkt_len_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkt_len_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkt_len_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkt_len_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkt_len_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean)) AND bwd_pkt_len_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean)) AND bwd_pkt_len_mean <> floor(bwd_pkt_len_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean) AND NOT isinf(bwd_pkt_len_mean)) THEN bwd_pkt_len_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkt_len_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkt_len_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkt_len_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkt_len_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std)) AND bwd_pkt_len_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std)) AND bwd_pkt_len_std <> floor(bwd_pkt_len_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkt_len_std IS NOT NULL AND NOT isnan(bwd_pkt_len_std) AND NOT isinf(bwd_pkt_len_std)) THEN bwd_pkt_len_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_len_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_len_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_len_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_len_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max)) AND pkt_len_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max)) AND pkt_len_max <> floor(pkt_len_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_len_max IS NOT NULL AND NOT isnan(pkt_len_max) AND NOT isinf(pkt_len_max)) THEN pkt_len_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_len_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_len_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_len_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_len_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min)) AND pkt_len_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min)) AND pkt_len_min <> floor(pkt_len_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_len_min IS NOT NULL AND NOT isnan(pkt_len_min) AND NOT isinf(pkt_len_min)) THEN pkt_len_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_len_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_len_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_len_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_len_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean)) AND pkt_len_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean)) AND pkt_len_mean <> floor(pkt_len_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean) AND NOT isinf(pkt_len_mean)) THEN pkt_len_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_len_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_len_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_len_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_len_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std)) AND pkt_len_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std)) AND pkt_len_std <> floor(pkt_len_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std) AND NOT isinf(pkt_len_std)) THEN pkt_len_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_len_var' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_len_var IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_len_var), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_len_var), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var)) AND pkt_len_var < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var)) AND pkt_len_var <> floor(pkt_len_var), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_len_var IS NOT NULL AND NOT isnan(pkt_len_var) AND NOT isinf(pkt_len_var)) THEN pkt_len_var END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_header_len' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_header_len IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_header_len), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_header_len), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len)) AND fwd_header_len < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len)) AND fwd_header_len <> floor(fwd_header_len), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_header_len IS NOT NULL AND NOT isnan(fwd_header_len) AND NOT isinf(fwd_header_len)) THEN fwd_header_len END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_header_len' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_header_len IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_header_len), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_header_len), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len)) AND bwd_header_len < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len)) AND bwd_header_len <> floor(bwd_header_len), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_header_len IS NOT NULL AND NOT isnan(bwd_header_len) AND NOT isinf(bwd_header_len)) THEN bwd_header_len END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_seg_size_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_seg_size_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_seg_size_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_seg_size_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_seg_size_min IS NOT NULL AND NOT isnan(fwd_seg_size_min) AND NOT isinf(fwd_seg_size_min)) AND fwd_seg_size_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_seg_size_min IS NOT NULL AND NOT isnan(fwd_seg_size_min) AND NOT isinf(fwd_seg_size_min)) AND fwd_seg_size_min <> floor(fwd_seg_size_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_seg_size_min IS NOT NULL AND NOT isnan(fwd_seg_size_min) AND NOT isinf(fwd_seg_size_min)) THEN fwd_seg_size_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_act_data_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_act_data_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_act_data_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_act_data_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts)) AND fwd_act_data_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts)) AND fwd_act_data_pkts <> floor(fwd_act_data_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_act_data_pkts IS NOT NULL AND NOT isnan(fwd_act_data_pkts) AND NOT isinf(fwd_act_data_pkts)) THEN fwd_act_data_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_iat_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_iat_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_iat_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_iat_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean)) AND flow_iat_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean)) AND flow_iat_mean <> floor(flow_iat_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND NOT isinf(flow_iat_mean)) THEN flow_iat_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_iat_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_iat_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_iat_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_iat_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max)) AND flow_iat_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max)) AND flow_iat_max <> floor(flow_iat_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_iat_max IS NOT NULL AND NOT isnan(flow_iat_max) AND NOT isinf(flow_iat_max)) THEN flow_iat_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_iat_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_iat_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_iat_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_iat_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min)) AND flow_iat_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min)) AND flow_iat_min <> floor(flow_iat_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_iat_min IS NOT NULL AND NOT isnan(flow_iat_min) AND NOT isinf(flow_iat_min)) THEN flow_iat_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'flow_iat_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(flow_iat_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(flow_iat_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(flow_iat_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std)) AND flow_iat_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std)) AND flow_iat_std <> floor(flow_iat_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (flow_iat_std IS NOT NULL AND NOT isnan(flow_iat_std) AND NOT isinf(flow_iat_std)) THEN flow_iat_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_iat_tot' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_iat_tot IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_iat_tot), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_iat_tot), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot)) AND fwd_iat_tot < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot)) AND fwd_iat_tot <> floor(fwd_iat_tot), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_iat_tot IS NOT NULL AND NOT isnan(fwd_iat_tot) AND NOT isinf(fwd_iat_tot)) THEN fwd_iat_tot END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_iat_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_iat_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_iat_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_iat_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max)) AND fwd_iat_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max)) AND fwd_iat_max <> floor(fwd_iat_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_iat_max IS NOT NULL AND NOT isnan(fwd_iat_max) AND NOT isinf(fwd_iat_max)) THEN fwd_iat_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_iat_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_iat_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_iat_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_iat_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min)) AND fwd_iat_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min)) AND fwd_iat_min <> floor(fwd_iat_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_iat_min IS NOT NULL AND NOT isnan(fwd_iat_min) AND NOT isinf(fwd_iat_min)) THEN fwd_iat_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_iat_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_iat_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_iat_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_iat_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean)) AND fwd_iat_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean)) AND fwd_iat_mean <> floor(fwd_iat_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_iat_mean IS NOT NULL AND NOT isnan(fwd_iat_mean) AND NOT isinf(fwd_iat_mean)) THEN fwd_iat_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_iat_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_iat_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_iat_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_iat_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std)) AND fwd_iat_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std)) AND fwd_iat_std <> floor(fwd_iat_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_iat_std IS NOT NULL AND NOT isnan(fwd_iat_std) AND NOT isinf(fwd_iat_std)) THEN fwd_iat_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_iat_tot' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_iat_tot IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_iat_tot), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_iat_tot), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot)) AND bwd_iat_tot < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot)) AND bwd_iat_tot <> floor(bwd_iat_tot), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_iat_tot IS NOT NULL AND NOT isnan(bwd_iat_tot) AND NOT isinf(bwd_iat_tot)) THEN bwd_iat_tot END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_iat_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_iat_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_iat_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_iat_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max)) AND bwd_iat_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max)) AND bwd_iat_max <> floor(bwd_iat_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_iat_max IS NOT NULL AND NOT isnan(bwd_iat_max) AND NOT isinf(bwd_iat_max)) THEN bwd_iat_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_iat_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_iat_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_iat_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_iat_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min)) AND bwd_iat_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min)) AND bwd_iat_min <> floor(bwd_iat_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_iat_min IS NOT NULL AND NOT isnan(bwd_iat_min) AND NOT isinf(bwd_iat_min)) THEN bwd_iat_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_iat_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_iat_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_iat_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_iat_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean)) AND bwd_iat_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean)) AND bwd_iat_mean <> floor(bwd_iat_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_iat_mean IS NOT NULL AND NOT isnan(bwd_iat_mean) AND NOT isinf(bwd_iat_mean)) THEN bwd_iat_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_iat_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_iat_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_iat_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_iat_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std)) AND bwd_iat_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std)) AND bwd_iat_std <> floor(bwd_iat_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_iat_std IS NOT NULL AND NOT isnan(bwd_iat_std) AND NOT isinf(bwd_iat_std)) THEN bwd_iat_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_psh_flags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_psh_flags IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_psh_flags), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_psh_flags), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags)) AND fwd_psh_flags < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags)) AND fwd_psh_flags <> floor(fwd_psh_flags), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_psh_flags IS NOT NULL AND NOT isnan(fwd_psh_flags) AND NOT isinf(fwd_psh_flags)) THEN fwd_psh_flags END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_psh_flags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_psh_flags IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_psh_flags), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_psh_flags), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags)) AND bwd_psh_flags < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags)) AND bwd_psh_flags <> floor(bwd_psh_flags), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_psh_flags IS NOT NULL AND NOT isnan(bwd_psh_flags) AND NOT isinf(bwd_psh_flags)) THEN bwd_psh_flags END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_urg_flags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_urg_flags IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_urg_flags), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_urg_flags), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags)) AND fwd_urg_flags < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags)) AND fwd_urg_flags <> floor(fwd_urg_flags), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_urg_flags IS NOT NULL AND NOT isnan(fwd_urg_flags) AND NOT isinf(fwd_urg_flags)) THEN fwd_urg_flags END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_urg_flags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_urg_flags IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_urg_flags), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_urg_flags), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags)) AND bwd_urg_flags < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags)) AND bwd_urg_flags <> floor(bwd_urg_flags), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_urg_flags IS NOT NULL AND NOT isnan(bwd_urg_flags) AND NOT isinf(bwd_urg_flags)) THEN bwd_urg_flags END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fin_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fin_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fin_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fin_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt)) AND fin_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt)) AND fin_flag_cnt <> floor(fin_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fin_flag_cnt IS NOT NULL AND NOT isnan(fin_flag_cnt) AND NOT isinf(fin_flag_cnt)) THEN fin_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'syn_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(syn_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(syn_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(syn_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt)) AND syn_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt)) AND syn_flag_cnt <> floor(syn_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (syn_flag_cnt IS NOT NULL AND NOT isnan(syn_flag_cnt) AND NOT isinf(syn_flag_cnt)) THEN syn_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'rst_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(rst_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(rst_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(rst_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt)) AND rst_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt)) AND rst_flag_cnt <> floor(rst_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (rst_flag_cnt IS NOT NULL AND NOT isnan(rst_flag_cnt) AND NOT isinf(rst_flag_cnt)) THEN rst_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'psh_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(psh_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(psh_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(psh_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt)) AND psh_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt)) AND psh_flag_cnt <> floor(psh_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (psh_flag_cnt IS NOT NULL AND NOT isnan(psh_flag_cnt) AND NOT isinf(psh_flag_cnt)) THEN psh_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'ack_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ack_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(ack_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(ack_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt)) AND ack_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt)) AND ack_flag_cnt <> floor(ack_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (ack_flag_cnt IS NOT NULL AND NOT isnan(ack_flag_cnt) AND NOT isinf(ack_flag_cnt)) THEN ack_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'urg_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(urg_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(urg_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(urg_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt)) AND urg_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt)) AND urg_flag_cnt <> floor(urg_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (urg_flag_cnt IS NOT NULL AND NOT isnan(urg_flag_cnt) AND NOT isinf(urg_flag_cnt)) THEN urg_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'ece_flag_cnt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ece_flag_cnt IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(ece_flag_cnt), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(ece_flag_cnt), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt)) AND ece_flag_cnt < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt)) AND ece_flag_cnt <> floor(ece_flag_cnt), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (ece_flag_cnt IS NOT NULL AND NOT isnan(ece_flag_cnt) AND NOT isinf(ece_flag_cnt)) THEN ece_flag_cnt END) AS max_value
FROM flow_records
UNION ALL
SELECT 'down_up_ratio' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(down_up_ratio IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(down_up_ratio), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(down_up_ratio), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio)) AND down_up_ratio < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio)) AND down_up_ratio <> floor(down_up_ratio), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio) AND NOT isinf(down_up_ratio)) THEN down_up_ratio END) AS max_value
FROM flow_records
UNION ALL
SELECT 'pkt_size_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(pkt_size_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(pkt_size_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(pkt_size_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg)) AND pkt_size_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg)) AND pkt_size_avg <> floor(pkt_size_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg) AND NOT isinf(pkt_size_avg)) THEN pkt_size_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'init_fwd_win_byts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(init_fwd_win_byts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(init_fwd_win_byts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(init_fwd_win_byts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts)) AND init_fwd_win_byts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts)) AND init_fwd_win_byts <> floor(init_fwd_win_byts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (init_fwd_win_byts IS NOT NULL AND NOT isnan(init_fwd_win_byts) AND NOT isinf(init_fwd_win_byts)) THEN init_fwd_win_byts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'init_bwd_win_byts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(init_bwd_win_byts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(init_bwd_win_byts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(init_bwd_win_byts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts)) AND init_bwd_win_byts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts)) AND init_bwd_win_byts <> floor(init_bwd_win_byts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (init_bwd_win_byts IS NOT NULL AND NOT isnan(init_bwd_win_byts) AND NOT isinf(init_bwd_win_byts)) THEN init_bwd_win_byts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'active_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(active_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(active_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(active_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max)) AND active_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max)) AND active_max <> floor(active_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (active_max IS NOT NULL AND NOT isnan(active_max) AND NOT isinf(active_max)) THEN active_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'active_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(active_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(active_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(active_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min)) AND active_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min)) AND active_min <> floor(active_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (active_min IS NOT NULL AND NOT isnan(active_min) AND NOT isinf(active_min)) THEN active_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'active_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(active_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(active_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(active_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean)) AND active_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean)) AND active_mean <> floor(active_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (active_mean IS NOT NULL AND NOT isnan(active_mean) AND NOT isinf(active_mean)) THEN active_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'active_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(active_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(active_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(active_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std)) AND active_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std)) AND active_std <> floor(active_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (active_std IS NOT NULL AND NOT isnan(active_std) AND NOT isinf(active_std)) THEN active_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'idle_max' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(idle_max IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(idle_max), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(idle_max), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max)) AND idle_max < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max)) AND idle_max <> floor(idle_max), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (idle_max IS NOT NULL AND NOT isnan(idle_max) AND NOT isinf(idle_max)) THEN idle_max END) AS max_value
FROM flow_records
UNION ALL
SELECT 'idle_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(idle_min IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(idle_min), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(idle_min), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min)) AND idle_min < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min)) AND idle_min <> floor(idle_min), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (idle_min IS NOT NULL AND NOT isnan(idle_min) AND NOT isinf(idle_min)) THEN idle_min END) AS max_value
FROM flow_records
UNION ALL
SELECT 'idle_mean' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(idle_mean IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(idle_mean), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(idle_mean), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean)) AND idle_mean < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean)) AND idle_mean <> floor(idle_mean), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (idle_mean IS NOT NULL AND NOT isnan(idle_mean) AND NOT isinf(idle_mean)) THEN idle_mean END) AS max_value
FROM flow_records
UNION ALL
SELECT 'idle_std' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(idle_std IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(idle_std), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(idle_std), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std)) AND idle_std < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std)) AND idle_std <> floor(idle_std), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (idle_std IS NOT NULL AND NOT isnan(idle_std) AND NOT isinf(idle_std)) THEN idle_std END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_byts_b_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_byts_b_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_byts_b_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_byts_b_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg)) AND fwd_byts_b_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg)) AND fwd_byts_b_avg <> floor(fwd_byts_b_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_byts_b_avg IS NOT NULL AND NOT isnan(fwd_byts_b_avg) AND NOT isinf(fwd_byts_b_avg)) THEN fwd_byts_b_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_pkts_b_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_pkts_b_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_pkts_b_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_pkts_b_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_pkts_b_avg IS NOT NULL AND NOT isnan(fwd_pkts_b_avg) AND NOT isinf(fwd_pkts_b_avg)) AND fwd_pkts_b_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_pkts_b_avg IS NOT NULL AND NOT isnan(fwd_pkts_b_avg) AND NOT isinf(fwd_pkts_b_avg)) AND fwd_pkts_b_avg <> floor(fwd_pkts_b_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_pkts_b_avg IS NOT NULL AND NOT isnan(fwd_pkts_b_avg) AND NOT isinf(fwd_pkts_b_avg)) THEN fwd_pkts_b_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_byts_b_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_byts_b_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_byts_b_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_byts_b_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg)) AND bwd_byts_b_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg)) AND bwd_byts_b_avg <> floor(bwd_byts_b_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_byts_b_avg IS NOT NULL AND NOT isnan(bwd_byts_b_avg) AND NOT isinf(bwd_byts_b_avg)) THEN bwd_byts_b_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_pkts_b_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_pkts_b_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_pkts_b_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_pkts_b_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_pkts_b_avg IS NOT NULL AND NOT isnan(bwd_pkts_b_avg) AND NOT isinf(bwd_pkts_b_avg)) AND bwd_pkts_b_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_pkts_b_avg IS NOT NULL AND NOT isnan(bwd_pkts_b_avg) AND NOT isinf(bwd_pkts_b_avg)) AND bwd_pkts_b_avg <> floor(bwd_pkts_b_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_pkts_b_avg IS NOT NULL AND NOT isnan(bwd_pkts_b_avg) AND NOT isinf(bwd_pkts_b_avg)) THEN bwd_pkts_b_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_blk_rate_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_blk_rate_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_blk_rate_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_blk_rate_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_blk_rate_avg IS NOT NULL AND NOT isnan(fwd_blk_rate_avg) AND NOT isinf(fwd_blk_rate_avg)) AND fwd_blk_rate_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_blk_rate_avg IS NOT NULL AND NOT isnan(fwd_blk_rate_avg) AND NOT isinf(fwd_blk_rate_avg)) AND fwd_blk_rate_avg <> floor(fwd_blk_rate_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_blk_rate_avg IS NOT NULL AND NOT isnan(fwd_blk_rate_avg) AND NOT isinf(fwd_blk_rate_avg)) THEN fwd_blk_rate_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_blk_rate_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_blk_rate_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_blk_rate_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_blk_rate_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_blk_rate_avg IS NOT NULL AND NOT isnan(bwd_blk_rate_avg) AND NOT isinf(bwd_blk_rate_avg)) AND bwd_blk_rate_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_blk_rate_avg IS NOT NULL AND NOT isnan(bwd_blk_rate_avg) AND NOT isinf(bwd_blk_rate_avg)) AND bwd_blk_rate_avg <> floor(bwd_blk_rate_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_blk_rate_avg IS NOT NULL AND NOT isnan(bwd_blk_rate_avg) AND NOT isinf(bwd_blk_rate_avg)) THEN bwd_blk_rate_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'fwd_seg_size_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fwd_seg_size_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(fwd_seg_size_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(fwd_seg_size_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg)) AND fwd_seg_size_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg)) AND fwd_seg_size_avg <> floor(fwd_seg_size_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (fwd_seg_size_avg IS NOT NULL AND NOT isnan(fwd_seg_size_avg) AND NOT isinf(fwd_seg_size_avg)) THEN fwd_seg_size_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'bwd_seg_size_avg' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(bwd_seg_size_avg IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(bwd_seg_size_avg), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(bwd_seg_size_avg), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((bwd_seg_size_avg IS NOT NULL AND NOT isnan(bwd_seg_size_avg) AND NOT isinf(bwd_seg_size_avg)) AND bwd_seg_size_avg < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((bwd_seg_size_avg IS NOT NULL AND NOT isnan(bwd_seg_size_avg) AND NOT isinf(bwd_seg_size_avg)) AND bwd_seg_size_avg <> floor(bwd_seg_size_avg), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (bwd_seg_size_avg IS NOT NULL AND NOT isnan(bwd_seg_size_avg) AND NOT isinf(bwd_seg_size_avg)) THEN bwd_seg_size_avg END) AS max_value
FROM flow_records
UNION ALL
SELECT 'cwr_flag_count' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(cwr_flag_count IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(cwr_flag_count), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(cwr_flag_count), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count)) AND cwr_flag_count < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count)) AND cwr_flag_count <> floor(cwr_flag_count), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (cwr_flag_count IS NOT NULL AND NOT isnan(cwr_flag_count) AND NOT isinf(cwr_flag_count)) THEN cwr_flag_count END) AS max_value
FROM flow_records
UNION ALL
SELECT 'subflow_fwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(subflow_fwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(subflow_fwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(subflow_fwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts)) AND subflow_fwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts)) AND subflow_fwd_pkts <> floor(subflow_fwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (subflow_fwd_pkts IS NOT NULL AND NOT isnan(subflow_fwd_pkts) AND NOT isinf(subflow_fwd_pkts)) THEN subflow_fwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'subflow_bwd_pkts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(subflow_bwd_pkts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(subflow_bwd_pkts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(subflow_bwd_pkts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts)) AND subflow_bwd_pkts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts)) AND subflow_bwd_pkts <> floor(subflow_bwd_pkts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (subflow_bwd_pkts IS NOT NULL AND NOT isnan(subflow_bwd_pkts) AND NOT isinf(subflow_bwd_pkts)) THEN subflow_bwd_pkts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'subflow_fwd_byts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(subflow_fwd_byts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(subflow_fwd_byts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(subflow_fwd_byts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts)) AND subflow_fwd_byts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts)) AND subflow_fwd_byts <> floor(subflow_fwd_byts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (subflow_fwd_byts IS NOT NULL AND NOT isnan(subflow_fwd_byts) AND NOT isinf(subflow_fwd_byts)) THEN subflow_fwd_byts END) AS max_value
FROM flow_records
UNION ALL
SELECT 'subflow_bwd_byts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(subflow_bwd_byts IS NULL) AS BIGINT) AS nulls, CAST(count_if(coalesce(isnan(subflow_bwd_byts), false)) AS BIGINT) AS nans,
       CAST(count_if(coalesce(isinf(subflow_bwd_byts), false)) AS BIGINT) AS infinities,
       CAST(count_if(coalesce((subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts)) AND subflow_bwd_byts < 0, false)) AS BIGINT) AS negatives,
       CAST(count_if(coalesce((subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts)) AND subflow_bwd_byts <> floor(subflow_bwd_byts), false)) AS BIGINT) AS fractional,
       max(CASE WHEN (subflow_bwd_byts IS NOT NULL AND NOT isnan(subflow_bwd_byts) AND NOT isinf(subflow_bwd_byts)) THEN subflow_bwd_byts END) AS max_value
FROM flow_records
