-- Violations of each of the star's constraints.
WITH audit (table_name, column_name, rule_name, rows_checked, violations) AS (
    SELECT 'd_names', 'name_id', 'primary_key', count(*),
           count(*) FILTER (name_id IS NULL OR holders > 1)
    FROM (SELECT name_id, count(*) OVER (PARTITION BY name_id) AS holders FROM d_names)
    UNION ALL
    SELECT 'd_states', 'state_id', 'primary_key', count(*),
           count(*) FILTER (state_id IS NULL OR holders > 1)
    FROM (SELECT state_id, count(*) OVER (PARTITION BY state_id) AS holders FROM d_states)
    UNION ALL
    SELECT 'd_genders', 'gender_id', 'primary_key', count(*),
           count(*) FILTER (gender_id IS NULL OR holders > 1)
    FROM (SELECT gender_id, count(*) OVER (PARTITION BY gender_id) AS holders FROM d_genders)
    UNION ALL
    SELECT 'f_name_counts', 'fact_id', 'primary_key', count(*),
           count(*) FILTER (fact_id IS NULL OR holders > 1)
    FROM (SELECT fact_id, count(*) OVER (PARTITION BY fact_id) AS holders FROM f_name_counts)
    UNION ALL
    SELECT 'f_name_counts', 'name_id', 'foreign_key', count(*),
           count(name_id) FILTER (name_id NOT IN (SELECT name_id FROM d_names))
    FROM f_name_counts
    UNION ALL
    SELECT 'f_name_counts', 'gender_id', 'foreign_key', count(*),
           count(gender_id) FILTER (gender_id NOT IN (SELECT gender_id FROM d_genders))
    FROM f_name_counts
    UNION ALL
    SELECT 'f_name_counts', 'state_id', 'foreign_key', count(*),
           count(state_id) FILTER (state_id NOT IN (SELECT state_id FROM d_states))
    FROM f_name_counts
    UNION ALL
    SELECT 'd_states', 'state_code', 'max_length', count(*),
           count(*) FILTER (length(state_code) > 15)
    FROM d_states
    UNION ALL
    SELECT 'd_states', 'state_long', 'max_length', count(*),
           count(*) FILTER (length(state_long) > 31)
    FROM d_states
    UNION ALL
    SELECT 'd_names', 'first_name', 'max_length', count(*),
           count(*) FILTER (length(first_name) > 255)
    FROM d_names
    UNION ALL
    SELECT 'd_names', 'origin', 'max_length', count(*),
           count(*) FILTER (length(origin) > 255)
    FROM d_names
    UNION ALL
    SELECT 'd_genders', 'gender', 'domain', count(*),
           count(*) FILTER (gender NOT IN ('M', 'F', 'other'))
    FROM d_genders
)
SELECT * FROM audit
