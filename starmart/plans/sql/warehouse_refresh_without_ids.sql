-- All facts after a refresh, with their members.
WITH loadable AS (
    SELECT first_name, birth_year, gender, state_code, gender_id, state_id, births,
           CASE WHEN birth_year BETWEEN 1000 AND 9999 THEN make_date(birth_year, 1, 1) END AS year_date
    FROM state_names
    JOIN d_states USING (state_code)
    JOIN d_genders USING (gender)
    WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
), national AS (
    SELECT first_name, make_date(birth_year, 1, 1) AS year_date,
           CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END::BIGINT AS gender_id,
           sum(births)::BIGINT AS births
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), new_names AS (
    SELECT first_name FROM state_names WHERE length(first_name) <= 255
    EXCEPT
    SELECT first_name FROM d_names
), all_names AS (
    SELECT name_id, first_name, origin FROM d_names
    UNION ALL
    SELECT (1::BIGINT << 62) + row_number() OVER (ORDER BY first_name), first_name, 'unknown'
    FROM new_names
), members AS (
    SELECT first_name, min(name_id) AS name_id
    FROM all_names
    WHERE length(first_name) <= 255
    GROUP BY ALL
), with_states AS (
    SELECT name_id, year_date, gender_id, state_id, births FROM f_name_counts
    UNION ALL
    SELECT name_id, year_date, gender_id, state_id, births
    FROM loadable
    JOIN members USING (first_name)
    ANTI JOIN f_name_counts USING (year_date)
), covering AS (
    SELECT * FROM with_states WHERE births IS NOT NULL OR state_id = 0
), facts AS (
    SELECT * FROM with_states
    UNION ALL
    SELECT name_id, year_date, gender_id, 0, births
    FROM national
    JOIN members USING (first_name)
    ANTI JOIN covering USING (name_id, year_date, gender_id)
)
SELECT first_name,
       if(first_name IN (SELECT first_name FROM origin_names), 'Jewish', origin) AS origin,
       year_date, gender_id, state_id, births
FROM facts
LEFT JOIN all_names USING (name_id)
