-- Rows per class overall and in the stratified offline/online sets (exact quotas).
WITH strata AS (
  SELECT CASE WHEN lbl IS NULL OR isnan(lbl) THEN NULL ELSE lbl END AS stratum
  FROM (SELECT CASE WHEN regexp_full_match("Diabetes_012", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Diabetes_012") AS DOUBLE) END AS lbl FROM survey_rows)
), counts AS (
  SELECT stratum, count(*)::HUGEINT AS n FROM strata GROUP BY stratum
), totals AS (
  SELECT sum(n) AS big_n, (sum(n) + 4) // 5 AS online_total FROM counts
), shares AS (
  SELECT stratum, n, (online_total * n) // big_n AS floor_share,
         (online_total * n) % big_n AS remainder, online_total
  FROM counts, totals
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY remainder DESC, stratum IS NULL, stratum) AS priority,
         online_total - sum(floor_share) OVER () AS leftover
  FROM shares
), quotas AS (
  SELECT stratum, n, floor_share + CASE WHEN priority <= leftover THEN 1 ELSE 0 END AS quota FROM ranked
)
SELECT 'all' AS split, stratum AS label, n::BIGINT AS rows FROM quotas WHERE stratum IS NOT NULL
UNION ALL
SELECT 'offline', stratum, (n - quota)::BIGINT FROM quotas WHERE stratum IS NOT NULL
UNION ALL
SELECT 'online', stratum, quota::BIGINT FROM quotas WHERE stratum IS NOT NULL
ORDER BY split, label
