-- Each campaign-day under its platform's fee schedule.
SELECT *,
    if(sales = 0, NULL, platform) AS schedule,
    sales * CASE schedule WHEN 'amazon' THEN 0.15 WHEN 'walmart' THEN 0.12 ELSE 0.13 END AS referral_fee,
    orders::DOUBLE * CASE schedule WHEN 'amazon' THEN 3.5 WHEN 'walmart' THEN 3.0 ELSE 3.25 END AS fulfillment_fee,
    CASE schedule WHEN 'amazon' THEN 0.85 WHEN 'walmart' THEN 0.65 ELSE 0.75 END::DOUBLE AS storage_fee,
    referral_fee + fulfillment_fee + storage_fee AS total_platform_costs
FROM campaign_days
