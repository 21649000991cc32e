-- Each year's outcome and state facts when changed years are reloaded.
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
), released AS (
    SELECT first_name, birth_year, gender, state_code, births FROM loadable WHERE state_id <> 0
), differing AS (
    (FROM released EXCEPT ALL FROM state_facts) UNION ALL (FROM state_facts EXCEPT ALL FROM released)
), old_years AS (
    SELECT birth_year, count(*) AS old_rows, coalesce(sum(births), 0) AS old_births
    FROM state_facts
    GROUP BY ALL
), new_years AS (
    SELECT birth_year, count(*) AS new_rows, coalesce(sum(births), 0) AS new_births
    FROM released
    GROUP BY ALL
)
SELECT birth_year,
       CASE WHEN old_rows IS NULL THEN 'new'
            WHEN new_rows IS NULL THEN 'kept'
            WHEN birth_year IN (SELECT birth_year FROM differing) THEN 'replaced'
            ELSE 'unchanged' END AS outcome,
       coalesce(old_rows, 0) AS facts_before,
       coalesce(new_rows, old_rows) AS facts_after,
       coalesce(new_births, old_births)::BIGINT AS births_after
FROM old_years
FULL JOIN new_years USING (birth_year)
