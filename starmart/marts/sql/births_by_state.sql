-- Births per state and year.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), sums AS (
    SELECT state_code, birth_year, state_long, sum(births)::BIGINT AS births
    FROM star
    WHERE state_id <> 0
    GROUP BY ALL
)
SELECT *, births / nullif(sum(births) OVER (PARTITION BY birth_year), 0) AS year_share FROM sums
