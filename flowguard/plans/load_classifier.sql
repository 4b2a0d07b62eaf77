-- The model's feature list: labeled_flows columns between the keys and the label, in table order.
SELECT CAST(column_index - 4 AS INTEGER) AS position, column_name AS feature
FROM duckdb_columns()
WHERE table_name = 'labeled_flows' AND column_name NOT IN ('src_ip', 'dst_ip', 'timestamp', 'label')
