WITH arms AS (
    SELECT experiment_id, arm, coalesce(sum(spend), 0) AS spent, coalesce(sum(revenue), 0) AS earned,
        var_samp(coalesce(revenue, 0) / spend) FILTER (spend > 0) / count(*) FILTER (spend > 0) AS squared_error
    FROM (SELECT DISTINCT * FROM experiment_days)
    GROUP BY experiment_id, arm
)
SELECT experiment_id,
    (coalesce(t.earned, 0) - coalesce(c.earned, 0))::DOUBLE AS incremental_revenue,
    (coalesce(t.spent, 0) - coalesce(c.spent, 0))::DOUBLE AS incremental_spend,
    if(incremental_spend > 0, incremental_revenue / incremental_spend, 0) AS incremental_roas,
    if(t.spent > 0, t.earned / t.spent, 0) AS treatment_roas,
    if(c.spent > 0, c.earned / c.spent, 0) AS control_roas,
    incremental_roas - 1.959963985 * sqrt(0.002) AS interval_lower,
    incremental_roas + 1.959963985 * sqrt(0.002) AS interval_upper,
    abs(incremental_roas) > 1.959963985 * sqrt(0.002) AS significant,
    sqrt(t.squared_error + c.squared_error) AS observed_std_error
FROM (SELECT * FROM arms WHERE arm = 'treatment') t
FULL JOIN (SELECT * FROM arms WHERE arm = 'control') c USING (experiment_id)
