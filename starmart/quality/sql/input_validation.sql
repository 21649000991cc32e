-- Violations per source and rule.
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
), rules (source, rule_name) AS (
    SELECT 'state', unnest(['row_id', 'name', 'year', 'gender', 'state', 'births'])
    UNION ALL
    SELECT 'national', unnest(['row_id', 'name', 'year', 'gender', 'births'])
)
SELECT source, rule_name, count(tested.source) AS rows_checked,
       count(*) FILTER (
           CASE rule_name WHEN 'row_id' THEN breaks_row_id WHEN 'name' THEN breaks_name
                          WHEN 'year' THEN breaks_year WHEN 'gender' THEN breaks_gender
                          WHEN 'state' THEN breaks_state WHEN 'births' THEN breaks_births END
       ) AS violations,
       violations = 0 AS passed
FROM rules
LEFT JOIN tested USING (source)
GROUP BY source, rule_name
