-- The cells whose gap withholding doesn't explain.
WITH state_cells AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS state_births,
           count(DISTINCT state_code) AS reporting
    FROM state_names
    WHERE births > 0 AND first_name IS NOT NULL AND gender IS NOT NULL
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), national_cells AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS national_births
    FROM national_names
    WHERE births > 0 AND first_name IS NOT NULL AND gender IS NOT NULL
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), gaps AS (
    SELECT first_name, gender, birth_year, coalesce(state_births, 0) AS state_births,
           coalesce(national_births, 0) AS national_births, coalesce(reporting, 0) AS states_reporting,
           greatest(4 * (51 - states_reporting), 0) AS max_hidden
    FROM state_cells
    FULL JOIN national_cells USING (first_name, gender, birth_year)
)
SELECT *,
       CASE WHEN national_births = 0 THEN 'no_national'
            WHEN state_births > national_births THEN 'state_exceeds'
            WHEN national_births - state_births > max_hidden THEN 'gap_too_large' END AS finding
FROM gaps
WHERE finding IS NOT NULL
  AND birth_year IN (SELECT birth_year FROM state_cells INTERSECT SELECT birth_year FROM national_cells)
