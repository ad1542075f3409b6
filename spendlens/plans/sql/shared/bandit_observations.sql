SELECT campaign_id,
    count(*) FILTER (spend > 0) AS observations,
    (1 + coalesce(sum(coalesce(sales, 0) / spend) FILTER (spend > 0), 0)) / (1 + observations) AS bandit_value
FROM (SELECT DISTINCT * FROM campaign_reports WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id
