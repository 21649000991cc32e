-- The name dimension with the listed members marked.
WITH marked AS (
    SELECT *, if(first_name IN (SELECT first_name FROM origin_names), 'Jewish', origin) AS new_origin
    FROM d_names
)
SELECT name_id, first_name, new_origin AS origin, new_origin IS DISTINCT FROM marked.origin AS changed
FROM marked
