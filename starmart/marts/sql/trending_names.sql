-- Each year's ten most given names, and their standing a year earlier.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), sums AS (
    SELECT birth_year, first_name, sum(births)::BIGINT AS births
    FROM star
    WHERE first_name IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT birth_year,
           row_number() OVER (PARTITION BY birth_year ORDER BY births DESC, first_name) AS place,
           first_name, births
    FROM sums
)
SELECT r.*, earlier.place AS previous_place, earlier.births AS previous_births,
       r.births - earlier.births AS births_change
FROM ranked r
LEFT JOIN ranked earlier ON earlier.first_name = r.first_name AND earlier.birth_year = r.birth_year - 1
WHERE r.place <= 10
