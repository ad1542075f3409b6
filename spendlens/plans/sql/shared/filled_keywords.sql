-- The keyword reports with 0 for a missing number, each resulting row once.
SELECT DISTINCT keyword_id, campaign_id, keyword, match_type,
    coalesce(COLUMNS('^(impressions|clicks|spend|sales|orders)$'), 0),
    report_date, coalesce(bid, 0) AS bid, if(NOT isnan(avg_position), avg_position, 0) AS avg_position, load_date
FROM keyword_reports
