-- What each member receives in a build from nothing.
WITH members AS (
    SELECT DISTINCT first_name FROM state_names WHERE length(first_name) <= 255
), state_rows AS (
    SELECT * FROM state_names
    WHERE birth_year BETWEEN 1000 AND 9999 AND gender IN ('M', 'F', 'other')
      AND state_code IN (SELECT state_code FROM state_list)
), national AS (
    SELECT first_name, birth_year, if(gender IN ('M', 'F'), gender, 'other') AS gender,
           sum(births) AS births
    FROM national_names
    WHERE birth_year BETWEEN 1000 AND 9999
    GROUP BY 1, 2, 3
), facts AS (
    SELECT first_name, births, false AS is_top_up FROM state_rows
    UNION ALL
    SELECT first_name, births, true
    FROM national
    ANTI JOIN (FROM state_rows WHERE births IS NOT NULL) USING (first_name, birth_year, gender)
)
SELECT first_name,
       if(first_name IN (SELECT first_name FROM origin_names), 'Jewish', 'unknown') AS origin,
       count(*) FILTER (NOT is_top_up) AS state_facts,
       coalesce(sum(births) FILTER (NOT is_top_up), 0)::BIGINT AS state_births,
       count(*) FILTER (is_top_up) AS topup_facts,
       coalesce(sum(births) FILTER (is_top_up), 0)::BIGINT AS topup_births
FROM members
LEFT JOIN facts USING (first_name)
GROUP BY first_name
