SELECT campaign_id, horizon, forecast_date,
    max(predicted) FILTER (target = 'sales') AS predicted_sales,
    max(predicted) FILTER (target = 'roas') AS predicted_roas
FROM baseline_values
GROUP BY ALL
