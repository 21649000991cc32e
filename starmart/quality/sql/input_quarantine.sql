-- The source rows that break a rule, with their reasons.
WITH sources AS (
    SELECT 'state' AS source, row_id, first_name, birth_year, gender, state_code, births
    FROM state_names
    UNION ALL
    SELECT 'national', row_id, first_name, birth_year, gender, NULL, births
    FROM national_names
), tested AS (
    SELECT *,
           row_id IS NULL AS breaks_row_id,
           (length(first_name) <= 255) IS NOT TRUE AS breaks_name,
           (birth_year BETWEEN 1000 AND 9999) IS NOT TRUE AS breaks_year,
           (gender IN ('M', 'F', 'other')) IS NOT TRUE AS breaks_gender,
           source = 'state'
               AND (state_code IN (SELECT state_code FROM d_states)) IS NOT TRUE AS breaks_state,
           (births >= 5) IS NOT TRUE AS breaks_births
    FROM sources
)
SELECT source, row_id, first_name, birth_year, gender, state_code, births,
       concat_ws(',', if(breaks_row_id, 'row_id', NULL), if(breaks_name, 'name', NULL),
                 if(breaks_year, 'year', NULL), if(breaks_gender, 'gender', NULL),
                 if(breaks_state, 'state', NULL), if(breaks_births, 'births', NULL)) AS reasons
FROM tested
WHERE reasons <> ''
