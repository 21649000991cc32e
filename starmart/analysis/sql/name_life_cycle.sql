-- Each name and gender's history in brief.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM national_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), running AS (
    SELECT *, sum(births) OVER w AS so_far, birth_year - row_number() OVER w AS run,
           sum(births) OVER (PARTITION BY first_name, gender) AS in_all
    FROM given
    WINDOW w AS (PARTITION BY first_name, gender ORDER BY birth_year)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY first_name, gender, run) AS run_length FROM running
)
SELECT first_name, gender, sum(births)::BIGINT AS total_births, min(birth_year) AS first_year,
       max(birth_year) AS last_year, first(birth_year ORDER BY births DESC, birth_year) AS peak_year,
       max(births) AS peak_births, min(birth_year) FILTER (2 * so_far >= in_all) AS median_year,
       max(run_length) AS longest_run
FROM runs
GROUP BY first_name, gender
