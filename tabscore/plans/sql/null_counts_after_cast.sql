-- Per known column: rows, null cells, NaN cells.
WITH cast_rows AS (
SELECT resp_id,
       CASE WHEN regexp_full_match("Diabetes_012", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Diabetes_012") AS DOUBLE) END AS "Diabetes_012",
       CASE WHEN regexp_full_match("HighBP", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HighBP") AS DOUBLE) END AS "HighBP",
       CASE WHEN regexp_full_match("HighChol", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HighChol") AS DOUBLE) END AS "HighChol",
       CASE WHEN regexp_full_match("CholCheck", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("CholCheck") AS DOUBLE) END AS "CholCheck",
       CASE WHEN regexp_full_match("Smoker", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Smoker") AS DOUBLE) END AS "Smoker",
       CASE WHEN regexp_full_match("Stroke", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Stroke") AS DOUBLE) END AS "Stroke",
       CASE WHEN regexp_full_match("HeartDiseaseorAttack", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HeartDiseaseorAttack") AS DOUBLE) END AS "HeartDiseaseorAttack",
       CASE WHEN regexp_full_match("PhysActivity", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("PhysActivity") AS DOUBLE) END AS "PhysActivity",
       CASE WHEN regexp_full_match("Fruits", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Fruits") AS DOUBLE) END AS "Fruits",
       CASE WHEN regexp_full_match("Veggies", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Veggies") AS DOUBLE) END AS "Veggies",
       CASE WHEN regexp_full_match("HvyAlcoholConsump", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HvyAlcoholConsump") AS DOUBLE) END AS "HvyAlcoholConsump",
       CASE WHEN regexp_full_match("AnyHealthcare", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("AnyHealthcare") AS DOUBLE) END AS "AnyHealthcare",
       CASE WHEN regexp_full_match("NoDocbcCost", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("NoDocbcCost") AS DOUBLE) END AS "NoDocbcCost",
       CASE WHEN regexp_full_match("DiffWalk", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("DiffWalk") AS DOUBLE) END AS "DiffWalk",
       CASE WHEN regexp_full_match("Sex", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Sex") AS DOUBLE) END AS "Sex",
       CASE WHEN regexp_full_match("GenHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("GenHlth") AS DOUBLE) END AS "GenHlth",
       CASE WHEN regexp_full_match("Age", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Age") AS DOUBLE) END AS "Age",
       CASE WHEN regexp_full_match("Education", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Education") AS DOUBLE) END AS "Education",
       CASE WHEN regexp_full_match("Income", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Income") AS DOUBLE) END AS "Income",
       CASE WHEN regexp_full_match("BMI", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("BMI") AS DOUBLE) END AS "BMI",
       CASE WHEN regexp_full_match("MentHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("MentHlth") AS DOUBLE) END AS "MentHlth",
       CASE WHEN regexp_full_match("PhysHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("PhysHlth") AS DOUBLE) END AS "PhysHlth"
FROM survey_rows
)
SELECT 'Diabetes_012' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Diabetes_012" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Diabetes_012"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'HighBP' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "HighBP" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("HighBP"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'HighChol' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "HighChol" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("HighChol"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'CholCheck' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "CholCheck" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("CholCheck"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Smoker' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Smoker" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Smoker"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Stroke' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Stroke" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Stroke"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'HeartDiseaseorAttack' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "HeartDiseaseorAttack" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("HeartDiseaseorAttack"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'PhysActivity' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "PhysActivity" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("PhysActivity"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Fruits' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Fruits" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Fruits"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Veggies' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Veggies" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Veggies"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'HvyAlcoholConsump' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "HvyAlcoholConsump" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("HvyAlcoholConsump"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'AnyHealthcare' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "AnyHealthcare" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("AnyHealthcare"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'NoDocbcCost' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "NoDocbcCost" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("NoDocbcCost"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'DiffWalk' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "DiffWalk" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("DiffWalk"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Sex' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Sex" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Sex"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'GenHlth' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "GenHlth" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("GenHlth"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Age' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Age" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Age"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Education' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Education" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Education"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'Income' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "Income" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("Income"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'BMI' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "BMI" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("BMI"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'MentHlth' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "MentHlth" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("MentHlth"))::BIGINT AS nans FROM cast_rows
UNION ALL
SELECT 'PhysHlth' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "PhysHlth" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan("PhysHlth"))::BIGINT AS nans FROM cast_rows
