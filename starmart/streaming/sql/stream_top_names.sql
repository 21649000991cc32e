-- Each year's ten most given names per gender, in the state source.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM state_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
)
SELECT birth_year, gender,
       row_number() OVER (PARTITION BY birth_year, gender ORDER BY births DESC, first_name) AS place,
       first_name, births
FROM given
QUALIFY place <= 10
