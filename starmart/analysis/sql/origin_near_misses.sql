-- The members that the origin list misses only by case, padding or Unicode form.
WITH list_forms AS (
    SELECT trim(lower(nfc_normalize(first_name)), ' ' || chr(160)) AS form,
           min(first_name) AS list_name, count(DISTINCT first_name) AS list_spellings
    FROM origin_names
    GROUP BY ALL
)
SELECT name_id, first_name, list_name, list_spellings,
       (SELECT coalesce(sum(births), 0)::BIGINT FROM f_name_counts f WHERE f.name_id = n.name_id)
           AS births
FROM d_names n
ANTI JOIN origin_names USING (first_name)
JOIN list_forms ON form = trim(lower(nfc_normalize(first_name)), ' ' || chr(160))
WHERE form <> ''
