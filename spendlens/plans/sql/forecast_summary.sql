SELECT target, sum(predicted) AS total_value, avg(predicted) AS avg_value, stddev_samp(predicted) AS std_value,
    quantile_cont(predicted, 0.05) AS var_95,
    quantile_cont(predicted, 0.025) AS lower_95,
    quantile_cont(predicted, 0.975) AS upper_95,
    avg(predicted) FILTER (horizon >= 26) - avg(predicted) FILTER (horizon <= 5) AS trend,
    avg(predicted) FILTER (isodow(forecast_date) >= 6) AS weekend_avg,
    avg(predicted) FILTER (isodow(forecast_date) < 6) AS weekday_avg,
    abs(weekend_avg - weekday_avg) > 0.1 * weekday_avg AS weekend_effect
FROM baseline_values
GROUP BY target
