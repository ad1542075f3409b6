WITH valued AS (
    SELECT *, 4 * journey_value / journey_length * (1 / 1.12 + 0.3 / 1.12 ** 2 + 0.09 / 1.12 ** 3) AS clv
    FROM credited_touches
)
SELECT d.campaign_id, d.platform, d.report_date, count(clv) AS touches, coalesce(avg(clv), 250) AS avg_clv,
    if(touches > 0, sum(if(own_value <> 0, ensemble_share * clv, 0)), 1.2 * d.sales) AS clv_adjusted_attribution
FROM campaign_days d
LEFT JOIN valued t ON t.campaign_id = d.campaign_id AND t.touch_timestamp::DATE = d.report_date
GROUP BY d.campaign_id, d.platform, d.report_date, d.sales
