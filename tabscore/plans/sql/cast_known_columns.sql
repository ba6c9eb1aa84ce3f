-- Every survey row with the label and features read as numbers.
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
