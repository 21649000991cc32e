-- Nulls per column of each source.
WITH nulls (source, column_name, null_count, row_count) AS (
    SELECT 'state', 'row_id', count(*) - count(row_id), count(*) FROM state_names
    UNION ALL
    SELECT 'state', 'first_name', count(*) - count(first_name), count(*) FROM state_names
    UNION ALL
    SELECT 'state', 'birth_year', count(*) - count(birth_year), count(*) FROM state_names
    UNION ALL
    SELECT 'state', 'gender', count(*) - count(gender), count(*) FROM state_names
    UNION ALL
    SELECT 'state', 'state_code', count(*) - count(state_code), count(*) FROM state_names
    UNION ALL
    SELECT 'state', 'births', count(*) - count(births), count(*) FROM state_names
    UNION ALL
    SELECT 'national', 'row_id', count(*) - count(row_id), count(*) FROM national_names
    UNION ALL
    SELECT 'national', 'first_name', count(*) - count(first_name), count(*) FROM national_names
    UNION ALL
    SELECT 'national', 'birth_year', count(*) - count(birth_year), count(*) FROM national_names
    UNION ALL
    SELECT 'national', 'gender', count(*) - count(gender), count(*) FROM national_names
    UNION ALL
    SELECT 'national', 'births', count(*) - count(births), count(*) FROM national_names
)
SELECT * FROM nulls
