-- Each cell's counts and shares in both sources.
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
)
SELECT first_name, gender, birth_year, count_state, count_national, share_state, share_national,
       rel_diff, abs(rel_diff) AS rel_diff_abs, 100 * rel_diff AS rel_diff_pct
FROM compared
