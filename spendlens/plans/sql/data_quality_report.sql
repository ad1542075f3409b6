SELECT source_table,
    all_rows AS record_count,
    sum(missing_count) / sum(row_count) AS missing_data_rate,
    coalesce(list(column_name ORDER BY column_name) FILTER (missing_count > 0.3 * row_count), [])
        AS high_missing_columns,
    all_rows - different AS duplicate_count,
    coalesce(
        list(column_name ORDER BY column_name)
        FILTER (column_name IN ('impressions', 'clicks', 'spend', 'sales', 'orders') AND min_value < 0),
        []
    ) AS negative_columns,
    count(*) FILTER (column_name = 'report_date' AND distinct_count = 1) > 0 AS single_date,
    CASE
        WHEN record_count = 0 THEN 'empty'
        WHEN len(high_missing_columns) + len(negative_columns) + duplicate_count > 0 OR single_date THEN 'issues_found'
        ELSE 'good'
    END AS status
FROM source_repeats
LEFT JOIN source_columns USING (source_table)
GROUP BY source_table, all_rows, different
