-- Both sources' births per year.
WITH state AS (
    SELECT birth_year, coalesce(sum(births), 0)::BIGINT AS state_births FROM state_names GROUP BY ALL
), national AS (
    SELECT birth_year, coalesce(sum(births), 0)::BIGINT AS national_births
    FROM national_names
    GROUP BY ALL
)
SELECT birth_year, state_births, national_births, national_births - state_births AS gap
FROM state
FULL JOIN national USING (birth_year)
WHERE birth_year IS NOT NULL
