WITH touched AS (
    SELECT keyword_id, count(*) AS n, sum(journey_credit) AS credit FROM credited_touches GROUP BY keyword_id
), reported AS (
    SELECT keyword_id, sum(spend)::DOUBLE AS spent, sum(sales)::DOUBLE AS sold
    FROM (SELECT DISTINCT * FROM keyword_reports)
    GROUP BY keyword_id
)
SELECT keyword_id, coalesce(n, 0) AS touches, coalesce(credit, 0) AS journey_credit,
    coalesce(spent, 0) AS spend, coalesce(sold, 0) AS reported_sales,
    if(spend > 0, journey_credit / spend, 0) AS attributed_roas,
    if(spend > 0, reported_sales / spend, 0) AS reported_roas
FROM touched
FULL JOIN reported USING (keyword_id)
WHERE keyword_id IS NOT NULL
