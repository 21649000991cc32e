-- Births of the dashboard's opening selection.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
)
SELECT state_code, first_name, gender, birth_year, state_long, sum(births)::BIGINT AS births
FROM star
WHERE state_code IN ('AF', 'OG', 'LW', 'JF', 'GG', 'anonymized')
  AND (contains(first_name, 'a') OR contains(first_name, 'A'))
  AND gender IN ('M', 'F') AND birth_year BETWEEN 1975 AND 1999 AND origin = 'Jewish'
GROUP BY ALL
