-- Winning family per run by cv F1.
WITH cv AS (
  SELECT DISTINCT run_id, family, grid_index, fold, f1 FROM tuning_scores WHERE scope = 'cv'
), params AS (
  SELECT run_id, family, grid_index, arg_min(params, logged_at) AS params
  FROM tuning_scores WHERE scope = 'cv' GROUP BY ALL
), grid AS (
  SELECT cv.run_id, cv.family, cv.grid_index, p.params,
         count(DISTINCT fold) FILTER (WHERE f1 IS NOT NULL)::BIGINT AS folds,
         sum((f1 * 4611686018427387904)::BIGINT::HUGEINT)::DOUBLE / count(f1) / 4611686018427387904 AS cv_f1
  FROM cv JOIN params p USING (run_id, family, grid_index)
  GROUP BY cv.run_id, cv.family, cv.grid_index, p.params
), best AS (
  SELECT run_id, family, arg_max(grid_index, (cv_f1, -grid_index)) AS grid_index, max(cv_f1) AS cv_f1
  FROM grid WHERE cv_f1 IS NOT NULL GROUP BY run_id, family
), holdout AS (
  SELECT run_id, family, grid_index, max(f1) AS test_f1
  FROM (SELECT DISTINCT run_id, family, grid_index, f1 FROM tuning_scores WHERE scope = 'holdout')
  GROUP BY ALL
), board AS (
  SELECT b.run_id, b.family, b.grid_index, g.params, b.cv_f1, h.test_f1,
         CASE b.family WHEN 'LogisticRegression' THEN 0 WHEN 'RandomForest' THEN 1
                       WHEN 'DecisionTree' THEN 2 ELSE 3 END AS family_rank
  FROM best b JOIN grid g USING (run_id, family, grid_index)
  LEFT JOIN holdout h USING (run_id, family, grid_index)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY cv_f1 DESC, family_rank) AS r FROM board
)
SELECT run_id, family, grid_index, params, cv_f1, test_f1 FROM ranked WHERE r = 1
