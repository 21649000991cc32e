-- Each year's five biggest gainers and losers per gender.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM national_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), earlier AS (
    SELECT first_name, gender, birth_year + 1 AS birth_year, births FROM given
), changes AS (
    SELECT birth_year, gender, first_name, coalesce(given.births, 0) AS births,
           coalesce(earlier.births, 0) AS previous_births
    FROM given
    FULL JOIN earlier USING (first_name, gender, birth_year)
)
SELECT birth_year, gender, if(births > previous_births, 'rising', 'falling') AS direction,
       row_number() OVER (
           PARTITION BY birth_year, gender, births > previous_births
           ORDER BY abs(births - previous_births) DESC, first_name
       ) AS place,
       first_name, births, previous_births, births - previous_births AS births_change
FROM changes
SEMI JOIN given USING (birth_year, gender)
SEMI JOIN earlier USING (birth_year, gender)
WHERE births <> previous_births
QUALIFY place <= 5
