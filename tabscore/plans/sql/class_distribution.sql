-- Rows per readable class before cleaning, ascending.
WITH labels AS (SELECT CASE WHEN regexp_full_match("Diabetes_012", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Diabetes_012") AS DOUBLE) END AS label FROM survey_rows)
SELECT label, count(*)::BIGINT AS rows FROM labels
WHERE label IS NOT NULL AND NOT isnan(label)
GROUP BY label ORDER BY label
