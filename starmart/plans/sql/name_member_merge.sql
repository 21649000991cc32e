-- Each member's survivor among those of its plain form, and where the facts end up.
WITH forms AS (
    SELECT name_id, first_name,
           nullif(trim(lower(nfc_normalize(first_name)), ' ' || chr(160)), '') AS form,
           (SELECT count(*) FROM f_name_counts f WHERE f.name_id = n.name_id) AS facts
    FROM d_names n
), merged AS (
    SELECT name_id, facts,
           if(form IS NULL, name_id, min(name_id) OVER (PARTITION BY form)) AS survivor_id
    FROM forms
)
SELECT m.name_id, survivor_id, s.first_name AS survivor_name,
       if(m.name_id = survivor_id, 0, facts) AS facts_moved,
       if(m.name_id = survivor_id, sum(facts) OVER (PARTITION BY survivor_id), 0)::BIGINT AS facts_after
FROM merged m
JOIN d_names s ON s.name_id = survivor_id
