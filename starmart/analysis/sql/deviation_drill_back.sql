-- The source rows behind the ten worst deviations.
WITH state_sums AS (
    SELECT first_name, gender, birth_year, coalesce(sum(births), 0)::BIGINT AS count_state
    FROM state_names
    WHERE first_name IS NOT NULL AND gender IS NOT NULL AND birth_year IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT first_name, gender, birth_year, count_state, births AS count_national,
           (SELECT nullif(sum(count_state), 0)::DOUBLE FROM state_sums) AS state_total,
           (SELECT nullif(sum(births), 0)::DOUBLE FROM national_names) AS national_total
    FROM state_sums
    FULL JOIN national_names USING (first_name, gender, birth_year)
), compared AS (
    SELECT *, count_state / state_total AS share_state,
           count_national / national_total AS share_national,
           (share_national - share_state) / nullif(share_state, 0) AS rel_diff
    FROM counts
), worst AS (
    SELECT row_number() OVER (
               ORDER BY abs(count_national / count_state * (state_total / national_total) - 1) DESC,
                        first_name, gender, birth_year, count_national
           ) AS place,
           first_name, gender, birth_year, count_state, count_national, abs(rel_diff) AS rel_diff_abs
    FROM compared
    WHERE rel_diff IS NOT NULL
    QUALIFY place <= 10
), sources AS (
    SELECT 'state' AS source, row_id, first_name, birth_year, gender, state_code, births
    FROM state_names
    UNION ALL
    SELECT 'national', row_id, first_name, birth_year, gender, NULL, births
    FROM national_names
)
SELECT source, row_id, first_name, gender, birth_year, state_code, births
FROM sources
SEMI JOIN worst USING (first_name, gender, birth_year)
