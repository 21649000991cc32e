-- Members, states and births by origin and gender.
SELECT origin, gender, count(DISTINCT name_id) AS members,
       count(DISTINCT state_id) FILTER (state_id <> 0) AS states, sum(births)::BIGINT AS births
FROM f_name_counts
JOIN d_names USING (name_id)
JOIN d_genders USING (gender_id)
JOIN d_states USING (state_id)
GROUP BY origin, gender
