-- uses: standardised_roster, distinct_enrolments
WITH texts AS (
    SELECT row_no, fellow_id, COLUMNS(* EXCLUDE (row_no, fellow_id))::VARCHAR
    FROM (SELECT * REPLACE (enrollment_date::DATE AS enrollment_date) FROM standardised_roster)
    WHERE row_no IN (SELECT row_no FROM distinct_enrolments)
), fields AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, fellow_id))))
)
SELECT fellow_id, first_value(row_no) OVER field AS kept_row_no, row_no AS dropped_row_no, column_name,
       first_value(value) OVER field AS kept_value, value AS dropped_value
FROM fields
WINDOW field AS (PARTITION BY fellow_id, column_name ORDER BY row_no)
QUALIFY kept_value IS DISTINCT FROM dropped_value
