-- Size, year range, gender codes and births of each source.
SELECT 'state' AS source, count(*) AS row_count, min(birth_year) AS first_year,
       max(birth_year) AS last_year, count(DISTINCT gender) AS gender_codes,
       coalesce(sum(births), 0)::BIGINT AS total_births
FROM state_names
UNION ALL
SELECT 'national', count(*), min(birth_year), max(birth_year), count(DISTINCT gender),
       coalesce(sum(births), 0)::BIGINT
FROM national_names
