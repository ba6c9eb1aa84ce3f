-- Rows that training cleaning drops, with the offending columns in schema order.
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
SELECT resp_id,
       list_filter([
         CASE WHEN "Diabetes_012" IS NULL OR isnan("Diabetes_012") THEN 'Diabetes_012' END,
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
       ], lambda x: x IS NOT NULL) AS bad_columns
FROM cast_rows
WHERE ("Diabetes_012" IS NULL OR isnan("Diabetes_012"))
   OR ("HighBP" IS NULL OR isnan("HighBP"))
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
