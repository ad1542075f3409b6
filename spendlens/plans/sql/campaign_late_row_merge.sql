WITH arrivals AS (
    SELECT campaign_id, platform, report_date,
        count(*) FILTER (late) AS late_rows,
        CASE late_rows WHEN 0 THEN 'keep' WHEN count(*) THEN 'insert' ELSE 'update' END AS merge_action,
        (sum(coalesce(spend, 0)) FILTER (NOT late))::DOUBLE AS spend_before,
        (sum(coalesce(sales, 0)) FILTER (NOT late))::DOUBLE AS sales_before
    FROM (SELECT *, load_date - report_date > 1 AS late FROM counted_reports)
    GROUP BY campaign_id, platform, report_date
)
SELECT campaign_id, platform, report_date, merge_action, late_rows, spend_before, sales_before, spend, sales,
    sum(exact_sales) OVER week / coalesce(nullif(sum(exact_spend) OVER week, 0), 1) AS roas_rolling_7d
FROM campaign_days
JOIN arrivals USING (campaign_id, platform, report_date)
WINDOW week AS (PARTITION BY campaign_id ORDER BY report_date, platform ROWS 6 PRECEDING)
