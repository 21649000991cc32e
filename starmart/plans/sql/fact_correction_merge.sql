-- The facts after the state source is merged in, with their outcomes.
WITH loadable AS (
    SELECT first_name, birth_year, gender, state_code, gender_id, state_id, births,
           CASE WHEN birth_year BETWEEN 1000 AND 9999 THEN make_date(birth_year, 1, 1) END AS year_date
    FROM state_names
    JOIN d_states USING (state_code)
    JOIN d_genders USING (gender)
    WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
), cells AS (
    SELECT first_name, year_date, gender_id, state_id, sum(coalesce(births, 0))::BIGINT AS new_births
    FROM loadable
    GROUP BY ALL
), facts AS (
    SELECT * FROM f_name_counts LEFT JOIN d_names USING (name_id)
)
SELECT fact_id AS old_fact_id, first_name, year_date, gender_id, state_id,
       coalesce(new_births, facts.births) AS births,
       CASE WHEN fact_id IS NULL THEN 'inserted'
            WHEN new_births IS NULL THEN 'kept'
            WHEN new_births = facts.births THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM facts
FULL JOIN cells USING (first_name, year_date, gender_id, state_id)
QUALIFY new_births IS NULL
     OR row_number() OVER (PARTITION BY first_name, year_date, gender_id, state_id ORDER BY fact_id) = 1
