SELECT count(*) AS campaign_days, avg(true_roas) AS avg_roas, stddev_samp(true_roas) AS std_roas,
    min(true_roas) AS min_roas, max(true_roas) AS max_roas,
    quantile_cont(true_roas, 0.25) AS p25, median(true_roas) AS median_roas, quantile_cont(true_roas, 0.75) AS p75,
    count(*) FILTER (true_roas > 3 + 1e-9) AS days_above_3,
    count(*) FILTER (true_roas < 2 - 1e-9) AS days_below_2,
    count(*) FILTER (true_roas >= 2 - 1e-9) AS breakeven_days,
    100 * breakeven_days / nullif(count(*), 0) AS breakeven_percentage
FROM return_days
