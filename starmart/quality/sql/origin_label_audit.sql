-- The members that are labelled but not listed, or listed but not labelled.
WITH members AS (
    SELECT *, coalesce(origin = 'Jewish', false) AS is_labelled,
           coalesce(first_name IN (SELECT first_name FROM origin_names), false) AS is_listed
    FROM d_names
)
SELECT name_id, first_name, origin, if(is_listed, 'not_marked', 'not_listed') AS finding,
       (SELECT coalesce(sum(births), 0) FROM f_name_counts f WHERE f.name_id = m.name_id)::BIGINT
           AS births
FROM members m
WHERE is_labelled != is_listed
