-- The three most given names of each state, year and gender.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), sums AS (
    SELECT state_code, birth_year, gender, first_name, sum(births)::BIGINT AS births
    FROM star
    WHERE state_id <> 0 AND first_name IS NOT NULL
    GROUP BY ALL
)
SELECT state_code, birth_year, gender, row_number() OVER (w ORDER BY births DESC, first_name) AS place,
       first_name, births, births / nullif(sum(births) OVER w, 0) AS group_share
FROM sums
WINDOW w AS (PARTITION BY state_code, birth_year, gender)
QUALIFY place <= 3
