-- One row per campaign and return measure.
SELECT campaign_id, metric, avg(daily) AS mean
FROM return_days
UNPIVOT (daily FOR metric IN (basic_roas, true_roas, contribution_roas, clv_roas, composite_roi_score))
GROUP BY campaign_id, metric
