-- The state rows that miss their dimensions only by the case or padding of a code.
SELECT row_id, first_name, birth_year, g.gender, s.state_code, births,
       if(s.state_code = r.state_code, 'unknown_gender', 'unknown_state') AS problem
FROM state_names r
JOIN d_states s ON lower(s.state_code) = lower(trim(r.state_code, ' ' || chr(160)))
JOIN d_genders g ON lower(g.gender) = lower(trim(r.gender, ' ' || chr(160)))
WHERE length(first_name) <= 255 AND birth_year BETWEEN 1000 AND 9999
  AND (s.state_code != r.state_code OR g.gender != r.gender)
