WITH counted AS (
    SELECT state_code, year(year_date) AS birth_year, count(*) AS facts
    FROM f_name_counts JOIN d_states USING (state_id)
    WHERE year_date IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT state_code, birth_year + 1 AS birth_year, facts FROM counted
), compared AS (
    SELECT state_code, birth_year,
           coalesce(counted.facts, 0) AS facts, coalesce(earlier.facts, 0) AS previous_facts
    FROM counted FULL JOIN earlier USING (state_code, birth_year)
)
SELECT *,
       CASE WHEN abs(facts - previous_facts) <= 4 * sqrt(facts + previous_facts) THEN 'steady'
            WHEN facts = 0 THEN 'missing'
            WHEN 3 * facts < 2 * previous_facts THEN 'too_few'
            WHEN 2 * facts > 3 * previous_facts THEN 'too_many'
            ELSE 'steady'
       END AS finding
FROM compared
WHERE birth_year > (SELECT min(birth_year) FROM counted)
  AND birth_year <= (SELECT max(birth_year) FROM counted)
