SELECT campaign_id, count(*) AS campaign_days, avg(composite_roi_score) AS avg_composite_roi_score,
    avg(if(sales > 0, (net - spend) / sales, 0)) AS avg_margin_rate,
    if(row_number() OVER best <= 10, row_number() OVER best, NULL)::INT AS top_rank,
    avg_composite_roi_score < 1.5 AS low_roi
FROM return_days
GROUP BY campaign_id
WINDOW best AS (ORDER BY avg(composite_roi_score) DESC, campaign_id)
