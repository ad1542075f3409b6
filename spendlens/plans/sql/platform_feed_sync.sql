SELECT platform, feed, count(*) AS records,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'disabled') AS disabled,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(DISTINCT (entity_id, report_date)) FILTER (outcome = 'accepted') AS entity_days,
    min(report_date) FILTER (outcome = 'accepted') AS first_date,
    max(report_date) FILTER (outcome = 'accepted') AS last_date
FROM feed_rows
GROUP BY platform, feed
