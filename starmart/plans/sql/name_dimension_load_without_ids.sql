-- The name dimension with the unseen names added.
WITH new_names AS (
    SELECT first_name FROM state_names WHERE length(first_name) <= 255
    EXCEPT
    SELECT first_name FROM d_names
)
SELECT first_name, origin, false AS is_new FROM d_names
UNION ALL
SELECT first_name, 'unknown', true FROM new_names
