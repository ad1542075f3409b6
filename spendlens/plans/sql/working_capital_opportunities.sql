SELECT campaign_id,
    count(*) FILTER (wc_carrying_cost > costly + 1e-9) AS costly_days,
    count(*) FILTER (payment_terms_days > 45) AS slow_days,
    sum(wc_carrying_cost) AS total_carrying_cost,
    avg(payment_terms_days) AS avg_payment_terms
FROM (SELECT *, quantile_cont(wc_carrying_cost, 0.8) OVER () AS costly FROM margin_days)
GROUP BY campaign_id
HAVING costly_days + slow_days > 0
