-- Records that cleaning drops, with body text and the bad features in order.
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
       decode(value) AS value_text
FROM records
)
SELECT partition, "offset", value_text,
       list_filter([
         CASE WHEN "HighBP" IS NULL OR isnan("HighBP") THEN 'HighBP' END,
         CASE WHEN "HighChol" IS NULL OR isnan("HighChol") THEN 'HighChol' END,
         CASE WHEN "CholCheck" IS NULL OR isnan("CholCheck") THEN 'CholCheck' END,
         CASE WHEN "Smoker" IS NULL OR isnan("Smoker") THEN 'Smoker' END,
         CASE WHEN "Stroke" IS NULL OR isnan("Stroke") THEN 'Stroke' END,
         CASE WHEN "HeartDiseaseorAttack" IS NULL OR isnan("HeartDiseaseorAttack") THEN 'HeartDiseaseorAttack' END,
         CASE WHEN "PhysActivity" IS NULL OR isnan("PhysActivity") THEN 'PhysActivity' END,
         CASE WHEN "Fruits" IS NULL OR isnan("Fruits") THEN 'Fruits' END,
         CASE WHEN "Veggies" IS NULL OR isnan("Veggies") THEN 'Veggies' END,
         CASE WHEN "HvyAlcoholConsump" IS NULL OR isnan("HvyAlcoholConsump") THEN 'HvyAlcoholConsump' END,
         CASE WHEN "AnyHealthcare" IS NULL OR isnan("AnyHealthcare") THEN 'AnyHealthcare' END,
         CASE WHEN "NoDocbcCost" IS NULL OR isnan("NoDocbcCost") THEN 'NoDocbcCost' END,
         CASE WHEN "DiffWalk" IS NULL OR isnan("DiffWalk") THEN 'DiffWalk' END,
         CASE WHEN "Sex" IS NULL OR isnan("Sex") THEN 'Sex' END,
         CASE WHEN "GenHlth" IS NULL OR isnan("GenHlth") THEN 'GenHlth' END,
         CASE WHEN "Age" IS NULL OR isnan("Age") THEN 'Age' END,
         CASE WHEN "Education" IS NULL OR isnan("Education") THEN 'Education' END,
         CASE WHEN "Income" IS NULL OR isnan("Income") THEN 'Income' END,
         CASE WHEN "BMI" IS NULL OR isnan("BMI") THEN 'BMI' END,
         CASE WHEN "MentHlth" IS NULL OR isnan("MentHlth") THEN 'MentHlth' END,
         CASE WHEN "PhysHlth" IS NULL OR isnan("PhysHlth") THEN 'PhysHlth' END
       ], lambda x: x IS NOT NULL) AS bad_features
FROM decoded
WHERE ("HighBP" IS NULL OR isnan("HighBP"))
   OR ("HighChol" IS NULL OR isnan("HighChol"))
   OR ("CholCheck" IS NULL OR isnan("CholCheck"))
   OR ("Smoker" IS NULL OR isnan("Smoker"))
   OR ("Stroke" IS NULL OR isnan("Stroke"))
   OR ("HeartDiseaseorAttack" IS NULL OR isnan("HeartDiseaseorAttack"))
   OR ("PhysActivity" IS NULL OR isnan("PhysActivity"))
   OR ("Fruits" IS NULL OR isnan("Fruits"))
   OR ("Veggies" IS NULL OR isnan("Veggies"))
   OR ("HvyAlcoholConsump" IS NULL OR isnan("HvyAlcoholConsump"))
   OR ("AnyHealthcare" IS NULL OR isnan("AnyHealthcare"))
   OR ("NoDocbcCost" IS NULL OR isnan("NoDocbcCost"))
   OR ("DiffWalk" IS NULL OR isnan("DiffWalk"))
   OR ("Sex" IS NULL OR isnan("Sex"))
   OR ("GenHlth" IS NULL OR isnan("GenHlth"))
   OR ("Age" IS NULL OR isnan("Age"))
   OR ("Education" IS NULL OR isnan("Education"))
   OR ("Income" IS NULL OR isnan("Income"))
   OR ("BMI" IS NULL OR isnan("BMI"))
   OR ("MentHlth" IS NULL OR isnan("MentHlth"))
   OR ("PhysHlth" IS NULL OR isnan("PhysHlth"))
