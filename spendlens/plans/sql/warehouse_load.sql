WITH products AS (
    SELECT DISTINCT asin, sku, platform, report_date, load_date,
        coalesce(COLUMNS(* EXCLUDE (asin, sku, platform, report_date, load_date)), 0)
    FROM product_reports
), costs AS (
    SELECT DISTINCT asin, report_date, load_date, coalesce(COLUMNS(* EXCLUDE (asin, report_date, load_date)), 0)
    FROM product_costs
), stored (source_table, rows_stored, amount) AS (
    SELECT 'campaign_reports', count(*), sum(exact_spend) FROM campaign_days
    UNION ALL SELECT 'keyword_reports', count(*), sum(spend) FROM filled_keywords
    UNION ALL SELECT 'product_reports', count(*), sum(total_sales) FROM products
    UNION ALL SELECT 'product_costs', count(*), sum(cost_of_goods_sold) FROM costs
    UNION ALL SELECT 'touchpoints', count(*), sum(conversion_value) FROM (SELECT DISTINCT * FROM touchpoints)
)
SELECT source_table, all_rows AS rows_read, all_rows - different AS rows_repeated,
    if(source_table = 'campaign_reports', different - (SELECT count(*) FROM counted_reports), 0) AS rows_set_aside,
    rows_stored, coalesce(amount, 0)::DOUBLE AS amount_stored
FROM source_repeats
JOIN stored USING (source_table)
