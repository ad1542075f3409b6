SELECT source_table, max(row_count) AS row_count, sum(null_count)::BIGINT AS null_cells,
    sum(text_length)::BIGINT AS text_length,
    coalesce(sum(total) FILTER (column_name IN ('spend', 'total_sales', 'cost_of_goods_sold', 'conversion_value')), 0)
        AS amount
FROM source_columns
GROUP BY source_table
