-- Decoded records with all 21 features present and not NaN.
WITH records AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS body FROM score_requests
), decoded AS (
SELECT partition, "offset",
       CASE WHEN json_type(body, '$.HighBP') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.HighBP')::DOUBLE END AS "HighBP",
       CASE WHEN json_type(body, '$.HighChol') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.HighChol')::DOUBLE END AS "HighChol",
       CASE WHEN json_type(body, '$.CholCheck') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.CholCheck')::DOUBLE END AS "CholCheck",
       CASE WHEN json_type(body, '$.Smoker') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Smoker')::DOUBLE END AS "Smoker",
       CASE WHEN json_type(body, '$.Stroke') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Stroke')::DOUBLE END AS "Stroke",
       CASE WHEN json_type(body, '$.HeartDiseaseorAttack') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.HeartDiseaseorAttack')::DOUBLE END AS "HeartDiseaseorAttack",
       CASE WHEN json_type(body, '$.PhysActivity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.PhysActivity')::DOUBLE END AS "PhysActivity",
       CASE WHEN json_type(body, '$.Fruits') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Fruits')::DOUBLE END AS "Fruits",
       CASE WHEN json_type(body, '$.Veggies') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Veggies')::DOUBLE END AS "Veggies",
       CASE WHEN json_type(body, '$.HvyAlcoholConsump') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.HvyAlcoholConsump')::DOUBLE END AS "HvyAlcoholConsump",
       CASE WHEN json_type(body, '$.AnyHealthcare') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.AnyHealthcare')::DOUBLE END AS "AnyHealthcare",
       CASE WHEN json_type(body, '$.NoDocbcCost') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.NoDocbcCost')::DOUBLE END AS "NoDocbcCost",
       CASE WHEN json_type(body, '$.DiffWalk') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.DiffWalk')::DOUBLE END AS "DiffWalk",
       CASE WHEN json_type(body, '$.Sex') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Sex')::DOUBLE END AS "Sex",
       CASE WHEN json_type(body, '$.GenHlth') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.GenHlth')::DOUBLE END AS "GenHlth",
       CASE WHEN json_type(body, '$.Age') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Age')::DOUBLE END AS "Age",
       CASE WHEN json_type(body, '$.Education') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Education')::DOUBLE END AS "Education",
       CASE WHEN json_type(body, '$.Income') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.Income')::DOUBLE END AS "Income",
       CASE WHEN json_type(body, '$.BMI') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.BMI')::DOUBLE END AS "BMI",
       CASE WHEN json_type(body, '$.MentHlth') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.MentHlth')::DOUBLE END AS "MentHlth",
       CASE WHEN json_type(body, '$.PhysHlth') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(body, '$.PhysHlth')::DOUBLE END AS "PhysHlth",
       "timestamp" AS ingest_timestamp
FROM records
)
SELECT * FROM decoded WHERE ("HighBP" IS NOT NULL AND NOT isnan("HighBP"))
  AND ("HighChol" IS NOT NULL AND NOT isnan("HighChol"))
  AND ("CholCheck" IS NOT NULL AND NOT isnan("CholCheck"))
  AND ("Smoker" IS NOT NULL AND NOT isnan("Smoker"))
  AND ("Stroke" IS NOT NULL AND NOT isnan("Stroke"))
  AND ("HeartDiseaseorAttack" IS NOT NULL AND NOT isnan("HeartDiseaseorAttack"))
  AND ("PhysActivity" IS NOT NULL AND NOT isnan("PhysActivity"))
  AND ("Fruits" IS NOT NULL AND NOT isnan("Fruits"))
  AND ("Veggies" IS NOT NULL AND NOT isnan("Veggies"))
  AND ("HvyAlcoholConsump" IS NOT NULL AND NOT isnan("HvyAlcoholConsump"))
  AND ("AnyHealthcare" IS NOT NULL AND NOT isnan("AnyHealthcare"))
  AND ("NoDocbcCost" IS NOT NULL AND NOT isnan("NoDocbcCost"))
  AND ("DiffWalk" IS NOT NULL AND NOT isnan("DiffWalk"))
  AND ("Sex" IS NOT NULL AND NOT isnan("Sex"))
  AND ("GenHlth" IS NOT NULL AND NOT isnan("GenHlth"))
  AND ("Age" IS NOT NULL AND NOT isnan("Age"))
  AND ("Education" IS NOT NULL AND NOT isnan("Education"))
  AND ("Income" IS NOT NULL AND NOT isnan("Income"))
  AND ("BMI" IS NOT NULL AND NOT isnan("BMI"))
  AND ("MentHlth" IS NOT NULL AND NOT isnan("MentHlth"))
  AND ("PhysHlth" IS NOT NULL AND NOT isnan("PhysHlth"))
