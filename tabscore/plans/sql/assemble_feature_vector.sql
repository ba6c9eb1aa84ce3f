-- The 21 features in vector-slot order as an array; null cells become NaN.
SELECT resp_id, [
  coalesce(CASE WHEN regexp_full_match("HighBP", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HighBP") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("HighChol", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HighChol") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("CholCheck", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("CholCheck") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Smoker", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Smoker") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Stroke", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Stroke") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("HeartDiseaseorAttack", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HeartDiseaseorAttack") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("PhysActivity", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("PhysActivity") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Fruits", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Fruits") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Veggies", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Veggies") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("HvyAlcoholConsump", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("HvyAlcoholConsump") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("AnyHealthcare", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("AnyHealthcare") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("NoDocbcCost", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("NoDocbcCost") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("DiffWalk", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("DiffWalk") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Sex", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Sex") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("GenHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("GenHlth") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Age", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Age") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Education", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Education") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("Income", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("Income") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("BMI", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("BMI") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("MentHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("MentHlth") AS DOUBLE) END, 'NaN'::DOUBLE),
  coalesce(CASE WHEN regexp_full_match("PhysHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("PhysHlth") AS DOUBLE) END, 'NaN'::DOUBLE)
] AS features
FROM survey_rows
