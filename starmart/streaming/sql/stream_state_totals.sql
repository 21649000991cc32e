-- Facts and births per state, year and gender.
SELECT state_code, year(year_date) AS birth_year, gender, state_long, count(*) AS facts,
       coalesce(sum(births), 0)::BIGINT AS births
FROM f_name_counts
JOIN d_genders USING (gender_id)
JOIN d_states USING (state_id)
WHERE year_date IS NOT NULL
GROUP BY ALL
