WITH weeks AS (
    SELECT DISTINCT campaign_id, report_date,
        (sum(exact_sales) OVER this_week)::DOUBLE AS sales_now,
        (sum(exact_spend) OVER this_week)::DOUBLE AS spend_now,
        (sum(exact_sales) OVER last_week)::DOUBLE AS sales_then,
        (sum(exact_spend) OVER last_week)::DOUBLE AS spend_then
    FROM campaign_days
    WINDOW this_week AS (PARTITION BY campaign_id ORDER BY age RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING),
        last_week AS (PARTITION BY campaign_id ORDER BY age RANGE BETWEEN 7 FOLLOWING AND 13 FOLLOWING)
), compared (campaign_id, report_date, metric, current_value, previous_value) AS (
    SELECT campaign_id, report_date, 'sales', sales_now, sales_then FROM weeks
    UNION ALL
    SELECT campaign_id, report_date, 'roas',
        if(spend_now > 0, sales_now / spend_now, 0), if(spend_then > 0, sales_then / spend_then, 0)
    FROM weeks
)
SELECT *, 1 - current_value / previous_value AS decline
FROM compared
WHERE previous_value > 0 AND decline > if(metric = 'sales', 0.15, 0.2) + 1e-9
