-- Yearly facts and births by the origin in force on their date.
WITH dated AS (
    SELECT year(year_date) AS birth_year, births,
           (SELECT u.origin FROM origin_updates u
            WHERE u.first_name = n.first_name AND u.origin IS NOT NULL
              AND u.valid_from <= f.year_date::TIMESTAMP
            ORDER BY u.valid_from DESC, u.update_id DESC
            LIMIT 1) AS stated
    FROM f_name_counts f
    JOIN d_names n USING (name_id)
    WHERE year_date IS NOT NULL
)
SELECT birth_year, coalesce(stated, 'unknown') AS origin, count(*) AS facts,
       coalesce(sum(births), 0)::BIGINT AS births
FROM dated
GROUP BY ALL
