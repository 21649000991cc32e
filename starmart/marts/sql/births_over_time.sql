-- Births and names in use per year.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), yearly AS (
    SELECT birth_year, sum(star.births)::BIGINT AS births,
           sum(if(gender = 'F', star.births, 0))::BIGINT AS female_births,
           sum(if(state_id = 0, star.births, 0))::BIGINT AS anonymized_births,
           count(DISTINCT first_name) AS names_used
    FROM star
    GROUP BY birth_year
)
SELECT y.*, y.births - earlier.births AS births_change
FROM yearly y
LEFT JOIN yearly earlier ON earlier.birth_year = y.birth_year - 1
