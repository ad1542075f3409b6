WITH paths AS (
    SELECT list(DISTINCT campaign) AS players, greatest(max(own_value), 0) AS worth
    FROM journey_touches
    GROUP BY customer_id, path_number
), players AS (
    SELECT campaign_id, count(*) FILTER (part > 0) AS converting_paths, sum(part) AS shapley_value
    FROM (SELECT unnest(players) AS campaign_id, worth / len(players) AS part FROM paths)
    GROUP BY campaign_id
)
SELECT p.*, coalesce(t.spend, 0) AS spend, if(t.spend > 0, shapley_value / t.spend, 0) AS shapley_roas
FROM players p
LEFT JOIN campaign_totals t USING (campaign_id)
