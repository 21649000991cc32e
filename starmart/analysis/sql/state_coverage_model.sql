-- Each decade's line of coverage on log national births.
WITH state_cells AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS state_births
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
), points AS (
    SELECT birth_year // 10 * 10 AS decade_start, ln(national_births) AS x,
           least(coalesce(state_births, 0) / national_births, 1) AS y
    FROM national_cells
    LEFT JOIN state_cells USING (first_name, gender, birth_year)
    WHERE birth_year IN (SELECT birth_year FROM state_cells)
)
SELECT decade_start, count(*) AS cells,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY decade_start
