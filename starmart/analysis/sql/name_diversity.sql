-- The concentration of births on names, per year and gender.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM national_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(births) OVER w AS so_far,
           sum(births) OVER (PARTITION BY birth_year, gender) AS in_all
    FROM given
    WINDOW w AS (PARTITION BY birth_year, gender ORDER BY births DESC, first_name)
)
SELECT birth_year, gender, count(*) AS names_used,
       sum(births / in_all) FILTER (place <= 10) AS top_ten_share,
       min(place) FILTER (2 * so_far >= in_all) AS names_for_half,
       sum(births / in_all * log2(in_all / births)) AS entropy_bits
FROM ranked
GROUP BY birth_year, gender
