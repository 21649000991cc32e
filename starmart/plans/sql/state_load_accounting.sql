-- State rows and births per year and load outcome.
WITH keyed AS (
    SELECT *,
           CASE WHEN birth_year BETWEEN 1000 AND 9999 THEN make_date(birth_year, 1, 1) END AS year_date
    FROM state_names
    LEFT JOIN d_states USING (state_code)
    LEFT JOIN d_genders USING (gender)
), outcomes AS (
    SELECT birth_year, births,
           CASE WHEN first_name IS NULL OR length(first_name) > 255 THEN 'bad_name'
                WHEN year_date IS NULL THEN 'bad_year'
                WHEN state_id IS NULL THEN 'unknown_state'
                WHEN gender_id IS NULL THEN 'unknown_gender'
                WHEN EXISTS (
                    SELECT 1 FROM f_name_counts f JOIN d_names n USING (name_id)
                    WHERE n.first_name = k.first_name AND f.year_date = k.year_date
                      AND f.gender_id = k.gender_id AND f.state_id = k.state_id
                ) THEN 'present'
                WHEN year_date IN (SELECT year_date FROM f_name_counts) THEN 'blocked'
                ELSE 'to_load' END AS outcome
    FROM keyed k
)
SELECT birth_year, outcome, count(*) AS row_count, coalesce(sum(births), 0)::BIGINT AS births
FROM outcomes
GROUP BY ALL
