WITH products AS (
    SELECT list(DISTINCT asin ORDER BY asin) AS asins FROM product_reports WHERE asin IS NOT NULL
), mapped AS (
    SELECT campaign_id, if(asin IS NULL, 'round_robin', 'settings') AS mapping,
        coalesce(asin, (SELECT asins[turn % len(asins) + 1] FROM products)) AS asin
    FROM (
        SELECT campaign_id, asin, row_number() OVER (PARTITION BY asin IS NULL ORDER BY campaign_id) - 1 AS turn
        FROM campaign_totals
        LEFT JOIN campaign_settings USING (campaign_id)
    )
), product_days AS (
    SELECT asin, report_date,
        sum(coalesce(total_sales, 0))::DOUBLE AS total_sales,
        sum(coalesce(units_sold, 0))::BIGINT AS units_sold,
        avg(coalesce(cost_per_unit, 0)) AS cost_per_unit,
        avg(coalesce(selling_price, 0)) AS selling_price,
        avg(coalesce(margin_per_unit, 0)) AS margin_per_unit
    FROM (SELECT DISTINCT * FROM product_reports)
    GROUP BY asin, report_date
)
SELECT campaign_id, platform, report_date, asin, mapping, spend, sales,
    total_sales, units_sold, cost_per_unit, selling_price, margin_per_unit
FROM campaign_days
JOIN mapped USING (campaign_id)
LEFT JOIN product_days USING (asin, report_date)
