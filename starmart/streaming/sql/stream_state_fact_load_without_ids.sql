-- A fact for each distinct loadable state row.
WITH members AS (
    SELECT * FROM d_names QUALIFY name_id = min(name_id) OVER (PARTITION BY first_name)
)
SELECT row_id, first_name, if(name_id IS NULL, 'unknown', origin) AS origin,
       make_date(birth_year, 1, 1) AS year_date, gender_id, state_id, births
FROM (SELECT DISTINCT * FROM state_names)
JOIN d_states USING (state_code)
JOIN d_genders USING (gender)
LEFT JOIN members USING (first_name)
WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
