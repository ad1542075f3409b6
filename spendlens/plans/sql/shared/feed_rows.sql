-- Each feed record with its outcome, and maps of its top-level texts, numbers and whole numbers.
SELECT *,
    platform = 'amazon' AND feed IN ('campaigns', 'keywords') AS amazon,
    texts[CASE feed
        WHEN 'campaigns' THEN if(amazon, 'campaignId', 'campaign_id')
        WHEN 'keywords' THEN if(amazon, 'keywordId', 'keyword_id')
        WHEN 'products' THEN 'asin'
    END] AS entity_id,
    CASE
        WHEN amazon AND regexp_full_match(texts['reportDate'], '\d{8}') THEN try_strptime(texts['reportDate'], '%Y%m%d')
        WHEN NOT amazon AND regexp_full_match(texts['date'], '\d{4}-\d\d-\d\d') THEN try_cast(texts['date'] AS DATE)
    END::DATE AS report_date,
    CASE
        WHEN entity_id IS NULL OR report_date IS NULL THEN 'rejected'
        WHEN amazon AND texts['state'] IS DISTINCT FROM 'enabled' THEN 'disabled'
        ELSE 'accepted'
    END AS outcome,
    counts['impressions'] AS impressions,
    counts['clicks'] AS clicks,
    numbers[if(amazon, 'cost', 'spend')] AS spend,
    numbers['sales'] AS sales,
    counts['orders'] AS orders
FROM (
    SELECT *, map(names, numerals) AS numbers,
        map(names, [if(numeral = floor(numeral), try_cast(numeral AS BIGINT), NULL) FOR numeral IN numerals]) AS counts
    FROM (
        SELECT *, json_keys(body) AS names,
            map(names, [json_extract_string(body, name) FOR name IN json_keys(body)]) AS texts,
            [
                if(json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(field AS DOUBLE), NULL)
                FOR field IN json_extract(body, '$.*')
            ] AS numerals
        FROM (SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, '{}') AS body FROM feed_records)
    )
)
