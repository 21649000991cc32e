-- The name dimension with the claims of all origin lists.
WITH claim AS (
    SELECT first_name, origin FROM origin_updates WHERE origin <> 'unknown'
    UNION
    SELECT first_name, 'Jewish' FROM origin_names
), claimed AS (
    SELECT first_name, string_agg(origin, '|' ORDER BY origin) AS joined, count(*) AS n
    FROM claim
    GROUP BY ALL
)
SELECT name_id, first_name,
       CASE WHEN first_name IN (SELECT first_name FROM origin_names) THEN 'Jewish'
            WHEN n = 1 THEN joined
            ELSE origin END AS origin,
       coalesce(joined, '') AS claims,
       coalesce(n, 0) > 1 AS disputed
FROM d_names
LEFT JOIN claimed USING (first_name)
