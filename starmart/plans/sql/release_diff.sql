-- The cells of loaded years in which the state source and the facts differ.
WITH loadable AS (
    SELECT first_name, birth_year, gender, state_code, gender_id, state_id, births,
           CASE WHEN birth_year BETWEEN 1000 AND 9999 THEN make_date(birth_year, 1, 1) END AS year_date
    FROM state_names
    JOIN d_states USING (state_code)
    JOIN d_genders USING (gender)
    WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
), state_facts AS (
    SELECT first_name, year(year_date) AS birth_year, gender, state_code, births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL AND state_id <> 0 AND first_name IS NOT NULL
), stored AS (
    SELECT first_name, birth_year, gender, state_code, sum(coalesce(births, 0))::BIGINT AS old_births
    FROM state_facts
    GROUP BY ALL
), released AS (
    SELECT first_name, birth_year, gender, state_code, sum(coalesce(births, 0))::BIGINT AS new_births
    FROM loadable
    WHERE birth_year IN (SELECT birth_year FROM state_facts)
    GROUP BY ALL
)
SELECT first_name, birth_year, gender, state_code, old_births, new_births,
       CASE WHEN old_births IS NULL THEN 'added'
            WHEN new_births IS NULL THEN 'withdrawn'
            ELSE 'corrected' END AS change_kind
FROM stored
FULL JOIN released USING (first_name, birth_year, gender, state_code)
WHERE old_births IS DISTINCT FROM new_births
