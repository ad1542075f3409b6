SELECT campaign_id, platform, report_date, spend, sales, clicks, impressions, roas, acos,
    coalesce(lag(spend, 1) OVER history, spend) AS spend_lag_1,
    coalesce(lag(spend, 3) OVER history, spend) AS spend_lag_3,
    coalesce(lag(spend, 7) OVER history, spend) AS spend_lag_7,
    coalesce(lag(sales, 1) OVER history, sales) AS sales_lag_1,
    coalesce(lag(sales, 3) OVER history, sales) AS sales_lag_3,
    coalesce(lag(sales, 7) OVER history, sales) AS sales_lag_7,
    coalesce(lag(roas, 1) OVER history, roas) AS roas_lag_1,
    coalesce(lag(roas, 3) OVER history, roas) AS roas_lag_3,
    coalesce(lag(roas, 7) OVER history, roas) AS roas_lag_7,
    coalesce(lag(acos, 1) OVER history, acos) AS acos_lag_1,
    coalesce(lag(acos, 3) OVER history, acos) AS acos_lag_3,
    coalesce(lag(acos, 7) OVER history, acos) AS acos_lag_7,
    avg(spend) OVER (history ROWS 6 PRECEDING) AS spend_mean_7,
    avg(spend) OVER (history ROWS 13 PRECEDING) AS spend_mean_14,
    avg(spend) OVER (history ROWS 29 PRECEDING) AS spend_mean_30,
    coalesce(avg(sales) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), sales) AS sales_mean_7,
    coalesce(avg(sales) OVER (history ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), sales) AS sales_mean_14,
    coalesce(avg(sales) OVER (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), sales) AS sales_mean_30,
    coalesce(avg(roas) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), roas) AS roas_mean_7,
    coalesce(avg(roas) OVER (history ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), roas) AS roas_mean_14,
    coalesce(avg(roas) OVER (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), roas) AS roas_mean_30,
    coalesce(avg(acos) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), acos) AS acos_mean_7,
    coalesce(avg(acos) OVER (history ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), acos) AS acos_mean_14,
    coalesce(avg(acos) OVER (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), acos) AS acos_mean_30,
    (isodow(report_date) - 1)::INT AS day_of_week,
    month(report_date)::INT AS month_number,
    quarter(report_date)::INT AS quarter_number,
    sin(2 * pi() * dayofyear(report_date) / 365) AS sin_day,
    cos(2 * pi() * dayofyear(report_date) / 365) AS cos_day,
    (dense_rank() OVER (ORDER BY platform) - 1)::INT AS platform_code,
    (dense_rank() OVER (ORDER BY campaign_type) - 1)::INT AS campaign_type_code
FROM campaign_days
WINDOW history AS (PARTITION BY campaign_id ORDER BY report_date, platform)
