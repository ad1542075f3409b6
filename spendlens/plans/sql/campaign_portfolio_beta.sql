WITH weighted AS (
    SELECT campaign_id, platform, report_date, margin_roas,
        spend / coalesce(nullif(sum(exact_spend) OVER (PARTITION BY report_date), 0), 1) AS portfolio_weight
    FROM margin_days
), market AS (
    SELECT *, sum(margin_roas * portfolio_weight) OVER (PARTITION BY report_date) AS portfolio_roas FROM weighted
)
SELECT *,
    if(
        count(*) OVER campaign > 5
            AND stddev_samp(margin_roas) OVER campaign >= 1e-9
            AND stddev_samp(portfolio_roas) OVER campaign >= 1e-9,
        corr(margin_roas, portfolio_roas) OVER campaign,
        1
    ) AS campaign_beta
FROM market
WINDOW campaign AS (PARTITION BY campaign_id)
