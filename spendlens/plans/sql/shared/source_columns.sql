-- Counts and ranges of every column of the five raw sources.
SELECT source_table, column_name, is_number,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) - count(if(is_number, number::VARCHAR, cell)) AS missing_count,
    count(DISTINCT cell) AS distinct_count,
    sum(if(data_type = 'VARCHAR', length(cell), 0)) AS text_length,
    min(number) AS min_value, max(number) AS max_value, stddev_samp(number) AS std_value, sum(number) AS total
FROM (
    SELECT source_table, c.column_name, cell, data_type,
        regexp_matches(data_type, 'BIGINT|DECIMAL|DOUBLE') AS is_number,
        if(is_number, nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE), NULL) AS number
    FROM source_cells c
    JOIN information_schema.columns i ON i.table_name = c.source_table AND i.column_name = c.column_name
)
GROUP BY ALL
