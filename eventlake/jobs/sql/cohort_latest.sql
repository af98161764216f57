-- Latest computed version of each cohort.
SELECT cohort_id, app_id, name, description, size, owners, last_computed, archived, published, definition
FROM cohorts
QUALIFY row_number() OVER (PARTITION BY cohort_id ORDER BY last_computed DESC) = 1
