-- The sources' agreement per size band.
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
    SELECT CASE WHEN national_births < 250 THEN 'rare'
                WHEN national_births > 255 THEN 'popular'
                ELSE 'between' END AS band,
           state_births / (SELECT sum(state_births) FROM state_cells) AS state_share,
           national_births / (SELECT sum(national_births) FROM national_cells) AS national_share
    FROM state_cells
    JOIN national_cells USING (first_name, gender, birth_year)
)
SELECT band, count(*) AS cells,
       avg(abs((national_share - state_share) / state_share)) AS mean_deviation,
       median(abs((national_share - state_share) / state_share)) AS median_deviation,
       CASE WHEN count(DISTINCT state_share) > 1 AND count(DISTINCT national_share) > 1
            THEN corr(state_share, national_share) END AS share_correlation
FROM shares
GROUP BY band
