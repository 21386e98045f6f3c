-- uses: clean_roster, clean_weekly_log, clean_responses, clean_engagements
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'nulled' ELSE 'rewritten' END AS change
FROM (
    SELECT 'fellows' AS dataset, row_no, unnest(['state', 'alc_code', 'enrollment_date']) AS column_name,
           unnest([r.state, r.alc_code, r.enrollment_date]) AS old_value,
           unnest([c.state, c.alc_code, c.enrollment_date::DATE::VARCHAR]) AS new_value
    FROM fellows r JOIN clean_roster c USING (row_no)
    UNION ALL
    SELECT 'alc', row_no, unnest(['state', 'alc_code']), unnest([r.state, r.alc_code]), unnest([c.state, c.alc_code])
    FROM alc r JOIN clean_weekly_log c USING (row_no)
    UNION ALL
    SELECT 'survey', row_no, 'phone_number', phone_number, phone_std FROM clean_responses
    UNION ALL
    SELECT 'employer', row_no, 'alc_code', r.alc_code, c.alc_code
    FROM employer r JOIN clean_engagements c USING (row_no)
)
WHERE old_value IS DISTINCT FROM new_value
