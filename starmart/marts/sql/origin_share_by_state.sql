-- The share of listed names per state and decade.
WITH star AS (
    SELECT first_name, origin, gender, state_id, state_code, state_long,
           year(year_date) AS birth_year, coalesce(births, 0) AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    JOIN d_genders USING (gender_id)
    JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
), sums AS (
    SELECT state_code, (floor(birth_year / 10) * 10)::BIGINT AS decade_start,
           sum(star.births)::BIGINT AS births,
           sum(if(origin = 'Jewish' OR first_name IN (SELECT first_name FROM origin_names),
                  star.births, 0))::BIGINT AS listed_births
    FROM star
    WHERE state_id <> 0
    GROUP BY 1, 2
)
SELECT *, listed_births / nullif(births, 0) AS listed_share,
       listed_share / nullif(sum(listed_births) OVER w / nullif(sum(births) OVER w, 0), 0) AS lift
FROM sums
WINDOW w AS (PARTITION BY decade_start)
