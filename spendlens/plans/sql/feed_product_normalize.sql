SELECT record_id, platform, entity_id AS asin, report_date,
    numbers['organic_sales'] AS organic_sales,
    numbers['paid_sales'] AS paid_sales,
    counts['units_sold'] AS units_sold,
    numbers['cost_per_unit'] AS cost_per_unit,
    numbers['selling_price'] AS selling_price,
    organic_sales + paid_sales AS total_sales,
    selling_price - cost_per_unit AS margin_per_unit
FROM feed_rows
WHERE feed = 'products' AND outcome = 'accepted'
