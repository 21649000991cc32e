-- The sources' agreement in each year that both cover.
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
), shares AS (
    SELECT birth_year, state_births, national_births,
           coalesce(state_births / sum(state_births) OVER w, 0) AS state_share,
           coalesce(national_births / sum(national_births) OVER w, 0) AS national_share
    FROM state_cells
    FULL JOIN national_cells USING (first_name, gender, birth_year)
    WINDOW w AS (PARTITION BY birth_year)
)
SELECT birth_year, count(state_births + national_births) AS cells_both,
       count(*) FILTER (national_births IS NULL) AS cells_state_only,
       count(*) FILTER (state_births IS NULL) AS cells_national_only,
       sum(state_births) / sum(national_births) AS coverage,
       sum(abs(state_share - national_share)) / 2 AS share_distance
FROM shares
GROUP BY birth_year
HAVING count(state_births) > 0 AND count(national_births) > 0
