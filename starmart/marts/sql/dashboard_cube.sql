-- Births and distinct names for every combination of the four filters.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
)
SELECT grouping(state_code, gender, origin, birth_year)::BIGINT AS rolled_up,
       state_code, gender, origin, birth_year, sum(births)::BIGINT AS births,
       count(DISTINCT first_name) AS names_used
FROM star
GROUP BY CUBE (state_code, gender, origin, birth_year)
HAVING count(*) > 0
