-- The static members after their upsert, with its outcome.
WITH stored AS (
    SELECT 'state' AS dimension, state_id AS member_id, state_code AS code, state_long AS long_name
    FROM d_states
    UNION ALL
    SELECT 'gender', gender_id, gender, NULL FROM d_genders
), incoming (dimension, member_id, code, long_name) AS (
    SELECT 'state', state_id, state_code, state_long FROM state_list
    UNION ALL
    VALUES ('gender', 0, 'M', NULL), ('gender', 1, 'F', NULL), ('gender', 2, 'other', NULL)
)
SELECT dimension, member_id,
       if(i.member_id IS NULL, s.code, i.code) AS code,
       if(i.member_id IS NULL, s.long_name, i.long_name) AS long_name,
       CASE WHEN s.member_id IS NULL THEN 'inserted'
            WHEN i.member_id IS NULL THEN 'kept'
            WHEN s.code = i.code AND s.long_name IS NOT DISTINCT FROM i.long_name THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stored s
FULL JOIN incoming i USING (dimension, member_id)
