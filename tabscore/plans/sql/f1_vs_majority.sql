-- Weighted F1 against the F1 of always predicting the commonest true class.
WITH cells AS (
  SELECT run_id, family, label, prediction, count(*) AS n FROM holdout_predictions GROUP BY ALL
), classes AS (
  SELECT run_id, family, label AS class FROM cells
  UNION
  SELECT run_id, family, prediction FROM cells
), per_class AS (
  SELECT k.run_id, k.family, k.class,
         coalesce(sum(c.n) FILTER (WHERE c.label = k.class), 0) AS support,
         coalesce(sum(c.n) FILTER (WHERE c.prediction = k.class), 0) AS predicted,
         coalesce(sum(c.n) FILTER (WHERE c.label = k.class AND c.prediction = k.class), 0) AS tp
  FROM classes k JOIN cells c ON c.run_id = k.run_id AND c.family = k.family
  GROUP BY k.run_id, k.family, k.class
), metrics AS (
  SELECT run_id, family, class, support::BIGINT AS support, tp::BIGINT AS tp,
         (predicted - tp)::BIGINT AS fp, (support - tp)::BIGINT AS fn,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END AS f1
  FROM per_class
), f1 AS (
  SELECT run_id, family, sum(support * f1) / sum(support) AS weighted_f1, sum(support) AS total
  FROM metrics GROUP BY run_id, family
), majority AS (
  SELECT run_id, family, arg_max(class, (support, -class)) AS majority_label, max(support) AS n_m
  FROM metrics WHERE support > 0 GROUP BY run_id, family
)
SELECT f.run_id, f.family, f.weighted_f1, m.majority_label,
       (m.n_m / f.total) * (2 * m.n_m) / (f.total + m.n_m) AS majority_f1,
       f.weighted_f1 - (m.n_m / f.total) * (2 * m.n_m) / (f.total + m.n_m) AS lift
FROM f1 f JOIN majority m USING (run_id, family)
