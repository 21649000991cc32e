-- Rows per source and gender value.
WITH sources AS (
    SELECT 'state' AS source, row_id, first_name, birth_year, gender, state_code, births
    FROM state_names
    UNION ALL
    SELECT 'national', row_id, first_name, birth_year, gender, NULL, births
    FROM national_names
)
SELECT source, gender, count(*) AS row_count, (gender IN ('M', 'F', 'other')) IS TRUE AS in_domain
FROM sources
GROUP BY source, gender
