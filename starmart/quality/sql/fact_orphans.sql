-- The ids of facts that their dimension lacks.
WITH unmatched AS (
    SELECT fact_id, 'name_id' AS column_name, name_id AS missing_id, births
    FROM f_name_counts ANTI JOIN d_names USING (name_id)
    UNION ALL
    SELECT fact_id, 'gender_id', gender_id, births
    FROM f_name_counts ANTI JOIN d_genders USING (gender_id)
    UNION ALL
    SELECT fact_id, 'state_id', state_id, births
    FROM f_name_counts ANTI JOIN d_states USING (state_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
