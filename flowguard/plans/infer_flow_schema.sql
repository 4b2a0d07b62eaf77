-- Narrowest type accepting every non-empty value, per header name over all flow files.
WITH h AS (
  SELECT file_name, string_split(content, chr(10)) AS lines,
         string_split(string_split(content, chr(10))[1], ',') AS names
  FROM flow_csv_files
), pn AS (
  SELECT column_name, CAST(count(DISTINCT file_name) AS BIGINT) AS files
  FROM (SELECT file_name, unnest(names) AS column_name FROM h) GROUP BY column_name
), ln AS (
  SELECT names, unnest(lines[2:len(lines) - 1]) AS line FROM h
), fields AS (
  SELECT names, string_split(line, ',') AS vals FROM ln WHERE line <> ''
), v AS (
  SELECT names[pos] AS column_name, vals[pos] AS value
  FROM (SELECT names, vals, generate_subscripts(vals, 1) AS pos FROM fields)
), t AS (
  SELECT column_name, value,
         regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL AS is_int,
         regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
         regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity|Inf)') AS is_double,
         regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
           AND try_cast(replace(value, 'T', ' ') AS TIMESTAMP) IS NOT NULL AS is_ts
  FROM v WHERE column_name IS NOT NULL AND value <> ''
), s AS (
  SELECT column_name, count(*) AS non_empty, count_if(NOT is_int) AS ni, count_if(NOT is_bigint) AS nb,
         count_if(NOT is_double) AS nd, count_if(NOT is_ts) AS nt
  FROM t GROUP BY column_name
)
SELECT pn.column_name, files, CAST(coalesce(non_empty, 0) AS BIGINT) AS non_empty,
       CASE WHEN non_empty IS NULL THEN 'string' WHEN ni = 0 THEN 'int' WHEN nb = 0 THEN 'bigint'
            WHEN nd = 0 THEN 'double' WHEN nt = 0 THEN 'timestamp' ELSE 'string' END AS data_type
FROM pn LEFT JOIN s USING (column_name)
