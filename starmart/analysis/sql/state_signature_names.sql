-- The ten names most typical of each state.
WITH placed AS (
    SELECT first_name, state_code, birth_year, births
    FROM state_names
    WHERE first_name IS NOT NULL AND births > 0 AND birth_year BETWEEN 1000 AND 9999
      AND state_code IN (SELECT state_code FROM d_states)
), sums AS (
    SELECT state_code, first_name, sum(births)::BIGINT AS births FROM placed GROUP BY ALL
), margins AS (
    SELECT *, sum(births) OVER () AS in_all,
           sum(births) OVER (PARTITION BY first_name) * sum(births) OVER (PARTITION BY state_code)
               AS product
    FROM sums
)
SELECT state_code,
       row_number() OVER (
           PARTITION BY state_code ORDER BY births * in_all - product DESC, first_name
       ) AS place,
       first_name, births, product / in_all AS expected_births, births / expected_births AS lift
FROM margins
QUALIFY place <= 10
