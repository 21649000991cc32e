SELECT fact_id, name_id, year_date, gender_id, state_id, births,
       concat_ws(',',
           CASE WHEN name_id IS NOT NULL AND name_id NOT IN (SELECT name_id FROM d_names)
                THEN 'name_id' END,
           CASE WHEN gender_id NOT IN (SELECT gender_id FROM d_genders) THEN 'gender_id' END,
           CASE WHEN state_id NOT IN (SELECT state_id FROM d_states) THEN 'state_id' END
       ) AS broken
FROM f_name_counts
WHERE broken <> ''
