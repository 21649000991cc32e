-- The cosine of every two states' name profiles, per decade.
WITH placed AS (
    SELECT first_name, state_code, birth_year, births
    FROM state_names
    WHERE first_name IS NOT NULL AND births > 0 AND birth_year BETWEEN 1000 AND 9999
      AND state_code IN (SELECT state_code FROM d_states)
), profiles AS (
    SELECT birth_year // 10 * 10 AS decade_start, state_code, first_name, sum(births)::DOUBLE AS births
    FROM placed
    GROUP BY ALL
), lengths AS (
    SELECT decade_start, state_code, sqrt(sum(births * births)) AS norm FROM profiles GROUP BY ALL
), pairs AS (
    SELECT decade_start, a.state_code AS state_a, b.state_code AS state_b, a.norm * b.norm AS norms
    FROM lengths a
    JOIN lengths b USING (decade_start)
    WHERE a.state_code < b.state_code
), products AS (
    SELECT decade_start, a.state_code AS state_a, b.state_code AS state_b, count(*) AS shared,
           sum(a.births * b.births) AS product
    FROM profiles a
    JOIN profiles b USING (decade_start, first_name)
    GROUP BY ALL
)
SELECT decade_start, state_a, state_b, coalesce(shared, 0) AS shared_names,
       coalesce(product / norms, 0) AS similarity
FROM pairs
LEFT JOIN products USING (decade_start, state_a, state_b)
