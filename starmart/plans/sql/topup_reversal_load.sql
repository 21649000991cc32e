-- The part of each top-up by which its cell exceeds the national count, negated.
WITH national AS (
    SELECT first_name, make_date(birth_year, 1, 1) AS year_date,
           CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END::BIGINT AS gender_id,
           coalesce(sum(births), 0)::BIGINT AS national_births
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), loaded AS (
    SELECT first_name, year_date, gender_id,
           sum(births)::BIGINT AS loaded_births,
           sum(births) FILTER (state_id = 0)::BIGINT AS topup_births
    FROM f_name_counts JOIN d_names USING (name_id)
    GROUP BY ALL
), members AS (
    SELECT first_name, min(name_id) AS name_id FROM d_names GROUP BY ALL
)
SELECT name_id, year_date, gender_id, 0::BIGINT AS state_id, national_births, loaded_births,
       -least(loaded_births - national_births, topup_births) AS births
FROM national
JOIN loaded USING (first_name, year_date, gender_id)
JOIN members USING (first_name)
WHERE loaded_births > national_births AND topup_births > 0
