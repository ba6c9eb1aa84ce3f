-- One row per declared column with whether the survey table has a column of exactly that name.
SELECT r.column_name, r.role,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'survey_rows' AND c.column_name = r.column_name) AS present
FROM feature_roles r
