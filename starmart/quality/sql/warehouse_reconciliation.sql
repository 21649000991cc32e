-- National, loaded and missing births per year and gender.
WITH loaded AS (
    SELECT year(year_date) AS birth_year, gender_id,
           sum(births) FILTER (state_id IS DISTINCT FROM 0) AS from_states,
           sum(births) FILTER (state_id = 0) AS topped_up
    FROM f_name_counts
    WHERE year_date IS NOT NULL AND gender_id IS NOT NULL
    GROUP BY ALL
), national AS (
    SELECT birth_year, CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END AS gender_id,
           sum(births) AS published
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
)
SELECT birth_year, gender_id, coalesce(published, 0)::BIGINT AS national_births,
       coalesce(from_states, 0)::BIGINT AS state_births, coalesce(topped_up, 0)::BIGINT AS topup_births,
       national_births - state_births - topup_births AS missing_births
FROM loaded
FULL JOIN national USING (birth_year, gender_id)
