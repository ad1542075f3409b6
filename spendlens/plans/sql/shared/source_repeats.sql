-- How many rows each raw source has, and how many different ones.
SELECT 'campaign_reports' AS source_table, count(*) AS all_rows, count(DISTINCT t) AS different FROM campaign_reports t
UNION ALL SELECT 'keyword_reports', count(*), count(DISTINCT t) FROM keyword_reports t
UNION ALL SELECT 'product_reports', count(*), count(DISTINCT t) FROM product_reports t
UNION ALL SELECT 'product_costs', count(*), count(DISTINCT t) FROM product_costs t
UNION ALL SELECT 'touchpoints', count(*), count(DISTINCT t) FROM touchpoints t
