SELECT coalesce(d.platform, '(all)') AS platform, count(*) AS campaign_days, avg(margin_roas) AS avg_margin_roas,
    avg(contribution_margin_rate) AS avg_margin_rate, median(contribution_margin_rate) AS median_margin_rate,
    count(*) FILTER (contribution_margin_rate < 0.2 - 1e-9) AS low_margin_days,
    count(*) FILTER (contribution_margin_rate > 0.5 + 1e-9) AS high_margin_days
FROM margin_days d
GROUP BY ROLLUP (d.platform)
HAVING count(*) > 0
