-- The cells with more than one fact.
SELECT name_id, year_date, gender_id, state_id, count(*) AS facts, min(fact_id) AS first_fact_id,
       count(DISTINCT births) AS distinct_counts, sum(births)::BIGINT AS births
FROM f_name_counts
GROUP BY ALL
HAVING count(*) > 1
