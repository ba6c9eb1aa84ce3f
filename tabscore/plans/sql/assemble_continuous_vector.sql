-- The three continuous answers as an array; null cells become NaN.
SELECT resp_id, [coalesce(CASE WHEN regexp_full_match("BMI", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("BMI") AS DOUBLE) END, 'NaN'::DOUBLE), coalesce(CASE WHEN regexp_full_match("MentHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("MentHlth") AS DOUBLE) END, 'NaN'::DOUBLE), coalesce(CASE WHEN regexp_full_match("PhysHlth", '\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*') THEN TRY_CAST(trim("PhysHlth") AS DOUBLE) END, 'NaN'::DOUBLE)] AS continuous_raw
FROM survey_rows
