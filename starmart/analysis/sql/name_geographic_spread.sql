-- Where each name started and how far it spread.
WITH placed AS (
    SELECT first_name, state_code, birth_year, births
    FROM state_names
    WHERE first_name IS NOT NULL AND births > 0 AND birth_year BETWEEN 1000 AND 9999
      AND state_code IN (SELECT state_code FROM d_states)
), starts AS (
    SELECT first_name, min(birth_year) AS first_year,
           first(state_code ORDER BY birth_year, births DESC, state_code) AS first_state
    FROM (SELECT first_name, birth_year, state_code, sum(births) AS births FROM placed GROUP BY ALL)
    GROUP BY first_name
), by_state AS (
    SELECT first_name, count(*) AS states_reached, max(births) / sum(births) AS top_state_share
    FROM (SELECT first_name, state_code, sum(births) AS births FROM placed GROUP BY ALL)
    GROUP BY first_name
), by_year AS (
    SELECT first_name, max(states) AS widest_states,
           first(birth_year ORDER BY states DESC, birth_year) AS widest_year
    FROM (SELECT first_name, birth_year, count(DISTINCT state_code) AS states FROM placed GROUP BY ALL)
    GROUP BY first_name
)
SELECT first_name, first_year, first_state, states_reached, widest_states, widest_year, top_state_share
FROM starts
JOIN by_state USING (first_name)
JOIN by_year USING (first_name)
