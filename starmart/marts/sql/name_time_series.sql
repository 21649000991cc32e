-- A gapless yearly series per name and gender.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), sums AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS given
    FROM star
    WHERE first_name IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT first_name, gender, unnest(generate_series(min(birth_year), max(birth_year))) AS birth_year
    FROM sums
    GROUP BY first_name, gender
)
SELECT first_name, gender, birth_year, coalesce(given, 0) AS births,
       (sum(given) OVER w)::BIGINT AS running_births,
       avg(coalesce(given, 0)) OVER (w ROWS 4 PRECEDING) AS mean_5y
FROM calendar
LEFT JOIN sums USING (first_name, gender, birth_year)
WINDOW w AS (PARTITION BY first_name, gender ORDER BY birth_year)
