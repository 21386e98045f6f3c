-- uses: distinct_log, state_forms
SELECT l.* REPLACE (coalesce(alc_code, 'UNKNOWN') AS alc_code, tidy AS state)
FROM distinct_log l LEFT JOIN state_forms ON typed = state
WHERE week_number IS DISTINCT FROM 99
