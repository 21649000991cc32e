-- New, continuing, returning and dropped names per year and gender.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM national_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), flagged AS (
    SELECT *, lag(birth_year) OVER w AS last_year, lead(birth_year) OVER w AS next_year
    FROM given
    WINDOW w AS (PARTITION BY first_name, gender ORDER BY birth_year)
), dropped AS (
    SELECT birth_year + 1 AS birth_year, gender, count(*) AS gone
    FROM flagged
    WHERE next_year IS DISTINCT FROM flagged.birth_year + 1
    GROUP BY 1, 2
)
SELECT birth_year, gender, count(*) AS names_used,
       count(*) FILTER (last_year IS NULL) AS new_names,
       count(*) FILTER (last_year = birth_year - 1) AS continuing_names,
       count(*) FILTER (last_year < birth_year - 1) AS returning_names,
       coalesce(max(gone), 0) AS dropped_names,
       coalesce(sum(births) FILTER (last_year IS NULL), 0)::BIGINT AS new_births
FROM flagged
LEFT JOIN dropped USING (birth_year, gender)
GROUP BY birth_year, gender
