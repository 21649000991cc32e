-- Each table's rows before and after the staging tables are dropped.
SELECT 'd_names' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM d_names
UNION ALL SELECT 'd_states', count(*), count(*) FROM d_states
UNION ALL SELECT 'd_genders', count(*), count(*) FROM d_genders
UNION ALL SELECT 'f_name_counts', count(*), count(*) FROM f_name_counts
UNION ALL SELECT 'raw_statenames', count(*), NULL FROM state_names
UNION ALL SELECT 'raw_nationalnames', count(*), NULL FROM national_names
UNION ALL SELECT 'raw_data', count(*), NULL FROM origin_names
