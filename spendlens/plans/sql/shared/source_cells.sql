-- Every cell of the five raw sources as text, beside the name of its table and column.
SELECT 'campaign_reports' AS source_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_reports)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'keyword_reports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM keyword_reports)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_reports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_reports)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_costs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_costs)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'touchpoints', * FROM (SELECT COLUMNS(*)::VARCHAR FROM touchpoints)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
