-- The row numbers delivered more than once.
WITH sources AS (
    SELECT 'state' AS source, row_id, first_name, birth_year, gender, state_code, births
    FROM state_names
    UNION ALL
    SELECT 'national', row_id, first_name, birth_year, gender, NULL, births
    FROM national_names
), delivered AS (
    SELECT source, row_id, count(*) AS copies, sum(coalesce(births, 0)) AS all_births
    FROM sources
    GROUP BY ALL
), different AS (
    SELECT source, row_id, count(*) AS versions, sum(coalesce(births, 0)) AS distinct_births
    FROM (SELECT DISTINCT * FROM sources)
    GROUP BY ALL
)
SELECT source, row_id, copies, versions, (all_births - distinct_births)::BIGINT AS surplus_births
FROM delivered
JOIN different USING (source, row_id)
WHERE copies > 1
