SELECT campaign_id, scenario, if(spend > 0, sales / spend, 0) AS base_roas, base_roas * factor AS stressed_roas,
    sales * (1 - factor) AS revenue_at_risk,
    CASE
        WHEN base_roas + 1e-9 >= 4 THEN 'excellent'
        WHEN base_roas + 1e-9 >= 2.5 THEN 'good'
        WHEN base_roas + 1e-9 >= 1.5 THEN 'fair'
        ELSE 'poor'
    END AS base_band,
    CASE
        WHEN stressed_roas + 1e-9 >= 4 THEN 'excellent'
        WHEN stressed_roas + 1e-9 >= 2.5 THEN 'good'
        WHEN stressed_roas + 1e-9 >= 1.5 THEN 'fair'
        ELSE 'poor'
    END AS stressed_band
FROM (
    SELECT *,
        unnest(['market_downturn', 'competition_increase', 'cost_inflation', 'platform_fee_increase']) AS scenario,
        unnest([0.8, 0.85, 0.9, 0.95]) AS factor
    FROM campaign_totals
)
