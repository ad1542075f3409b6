SELECT coalesce(d.campaign_id, '(all)') AS campaign_id,
    avg(true_roas) FILTER (age <= 7) AS recent_roas,
    avg(true_roas) FILTER (age >= 14) AS older_roas,
    CASE
        WHEN recent_roas > 1.05 * older_roas THEN 'improving'
        WHEN recent_roas < 0.95 * older_roas THEN 'declining'
        ELSE 'stable'
    END AS trend
FROM return_days d
GROUP BY ROLLUP (d.campaign_id)
HAVING count(*) > 0
