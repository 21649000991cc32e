-- Each cell's sums in both sources, with their gap and status.
WITH state AS (
    SELECT first_name, gender, birth_year, sum(coalesce(births, 0))::BIGINT AS state_births
    FROM state_names
    GROUP BY ALL
), national AS (
    SELECT first_name, gender, birth_year, sum(coalesce(births, 0))::BIGINT AS national_births
    FROM national_names
    GROUP BY ALL
)
SELECT first_name, gender, birth_year, state_births, national_births,
       national_births - state_births AS gap,
       CASE WHEN national_births IS NULL THEN 'state_only'
            WHEN state_births IS NULL THEN 'national_only'
            WHEN state_births > national_births THEN 'state_exceeds'
            ELSE 'matched' END AS status
FROM state
FULL JOIN national USING (first_name, gender, birth_year)
WHERE first_name IS NOT NULL AND gender IS NOT NULL AND birth_year IS NOT NULL
