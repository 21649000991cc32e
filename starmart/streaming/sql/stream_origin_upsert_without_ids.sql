-- The name dimension with each name's winning statement applied.
WITH winners AS (
    SELECT * FROM origin_updates
    WHERE length(first_name) <= 255 AND origin IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY first_name ORDER BY valid_from DESC, update_id DESC) = 1
)
SELECT first_name, coalesce(winners.origin, d_names.origin) AS origin, update_id, valid_from,
       name_id IS NULL AS is_new
FROM d_names
FULL JOIN winners USING (first_name)
