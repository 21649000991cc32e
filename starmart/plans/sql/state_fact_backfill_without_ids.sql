-- The facts of the cells that the warehouse lacks.
WITH loadable AS (
    SELECT first_name, birth_year, gender, state_code, gender_id, state_id, births,
           CASE WHEN birth_year BETWEEN 1000 AND 9999 THEN make_date(birth_year, 1, 1) END AS year_date
    FROM state_names
    JOIN d_states USING (state_code)
    JOIN d_genders USING (gender)
    WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
), facts AS (
    SELECT * FROM f_name_counts JOIN d_names USING (name_id)
)
SELECT first_name, year_date, gender_id, state_id, births
FROM loadable
ANTI JOIN facts USING (first_name, year_date, gender_id, state_id)
