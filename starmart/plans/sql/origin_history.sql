-- The periods of each name's origin.
WITH statements AS (
    SELECT first_name, valid_from, arg_max(origin, update_id) AS origin
    FROM origin_updates
    WHERE first_name IS NOT NULL AND origin IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT * FROM statements
    QUALIFY origin IS DISTINCT FROM lag(origin) OVER (PARTITION BY first_name ORDER BY valid_from)
)
SELECT first_name, row_number() OVER w AS version_no, origin, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY first_name ORDER BY valid_from)
