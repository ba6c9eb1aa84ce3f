-- Scored holdout rows per run, family, true and predicted class.
SELECT run_id, family, label, prediction, count(*)::BIGINT AS rows
FROM holdout_predictions GROUP BY ALL
