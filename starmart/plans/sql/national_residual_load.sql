-- The national births per cell beyond those that are loaded.
WITH national AS (
    SELECT first_name, make_date(birth_year, 1, 1) AS year_date,
           CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END::BIGINT AS gender_id,
           sum(births)::BIGINT AS births
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), members AS (
    SELECT first_name, min(name_id) AS name_id FROM d_names GROUP BY ALL
), loaded AS (
    SELECT first_name, year_date, gender_id, sum(births)::BIGINT AS births
    FROM f_name_counts
    JOIN d_names USING (name_id)
    GROUP BY ALL
)
SELECT name_id, year_date, gender_id, 0::BIGINT AS state_id,
       coalesce(national.births, 0) AS national_births, coalesce(loaded.births, 0) AS loaded_births,
       national_births - loaded_births AS births
FROM national
JOIN members USING (first_name)
LEFT JOIN loaded USING (first_name, year_date, gender_id)
WHERE national_births > loaded_births
