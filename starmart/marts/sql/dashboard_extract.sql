-- The star as flat rows.
SELECT fact_id, first_name, origin, gender, state_code, state_long, year_date,
       year(year_date) AS birth_year, births
FROM f_name_counts
JOIN d_names USING (name_id)
JOIN d_genders USING (gender_id)
JOIN d_states USING (state_id)
