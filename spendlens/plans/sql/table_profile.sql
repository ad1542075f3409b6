SELECT source_table, column_name, row_count, missing_count, min_value, max_value, std_value,
    if(is_number, row_count - missing_count >= 2 AND min_value = max_value, NULL) AS is_constant
FROM source_columns
