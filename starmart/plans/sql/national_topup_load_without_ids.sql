-- The national sums of cells with neither a count nor a top-up.
WITH national AS (
    SELECT first_name, make_date(birth_year, 1, 1) AS year_date,
           CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END::BIGINT AS gender_id,
           sum(births)::BIGINT AS births
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), members AS (
    SELECT first_name, min(name_id) AS name_id FROM d_names GROUP BY ALL
), covering AS (
    SELECT * FROM f_name_counts WHERE births IS NOT NULL OR state_id = 0
)
SELECT name_id, year_date, gender_id, 0::BIGINT AS state_id, births
FROM national
JOIN members USING (first_name)
ANTI JOIN covering USING (name_id, year_date, gender_id)
