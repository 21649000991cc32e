-- The national names that are no member and would not become one.
SELECT first_name, count(*) AS row_count, coalesce(sum(births), 0)::BIGINT AS lost_births,
       min(birth_year) AS first_year, max(birth_year) AS last_year
FROM national_names
ANTI JOIN d_names USING (first_name)
ANTI JOIN (SELECT first_name FROM state_names WHERE length(first_name) <= 255) USING (first_name)
WHERE first_name IS NOT NULL
GROUP BY ALL
