-- Label order of the classifier: most frequent first, ties by label (byte order).
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS label_id,
       CAST(count(*) AS BIGINT) AS train_rows
FROM labeled_flows GROUP BY label
