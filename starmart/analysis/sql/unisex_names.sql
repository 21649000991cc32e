-- The names given to both genders in a decade.
WITH given AS (
    SELECT first_name, gender, birth_year, sum(births)::BIGINT AS births
    FROM national_names
    WHERE first_name IS NOT NULL AND gender IN ('M', 'F') AND births > 0
      AND birth_year BETWEEN 1000 AND 9999
    GROUP BY ALL
), decades AS (
    SELECT first_name, birth_year // 10 * 10 AS decade_start,
           sum(if(gender = 'F', births, 0))::BIGINT AS female_births,
           sum(if(gender = 'M', births, 0))::BIGINT AS male_births,
           female_births / sum(births) AS female_share
    FROM given
    GROUP BY 1, 2
)
SELECT d.*, earlier.female_share AS previous_share
FROM decades d
LEFT JOIN decades earlier
       ON earlier.first_name = d.first_name AND earlier.decade_start = d.decade_start - 10
WHERE d.female_births > 0 AND d.male_births > 0
