-- uses: final_roster
SELECT dimension, value, count(*) AS raw_rows,
       count(*) FILTER (row_no IN (SELECT row_no FROM clean_roster)) AS clean_rows,
       count(*) FILTER (is_final) AS final_rows, final_rows / raw_rows AS kept_share
FROM (
    SELECT row_no, row_no IN (SELECT row_no FROM final_roster) AS is_final,
           unnest(['state', 'cohort_number', 'track', 'completion_status', 'certification_status']) AS dimension,
           unnest([state, cohort_number::VARCHAR, track, completion_status, certification_status]) AS value
    FROM standardised_roster
)
GROUP BY dimension, value
