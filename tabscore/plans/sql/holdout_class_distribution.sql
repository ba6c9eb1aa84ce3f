-- Scored holdout rows per run, family and true class.
SELECT run_id, family, label, count(*)::BIGINT AS rows
FROM holdout_predictions GROUP BY ALL
