-- uses: distinct_enrolments, distinct_log, email_holders
SELECT * FROM (
    SELECT 'fellows' AS dataset, row_no, 'duplicate_row' AS reason,
           min(row_no) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no)))) AS kept_row_no
    FROM fellows
    UNION ALL
    SELECT 'fellows', row_no, 'duplicate_key', min(row_no) OVER (PARTITION BY fellow_id) FROM distinct_enrolments
    UNION ALL
    SELECT 'fellows', row_no, if(email IS NULL, 'missing_email', 'duplicate_email'),
           min(row_no) OVER (PARTITION BY email)
    FROM roster_with_contacts
    UNION ALL
    SELECT 'fellows', row_no, 'duplicate_phone', min(row_no) OVER (PARTITION BY phone_std)
    FROM email_holders WHERE phone_std IS NOT NULL
    UNION ALL
    SELECT 'alc', row_no, 'duplicate_row', min(row_no) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no)))) FROM alc
    UNION ALL
    SELECT 'alc', row_no, 'sentinel_week', NULL FROM distinct_log WHERE week_number = 99
    UNION ALL
    SELECT 'survey', row_no, 'duplicate_key', min(row_no) OVER (PARTITION BY fellow_id, week) FROM survey
    UNION ALL
    SELECT 'employer', row_no, 'duplicate_row', min(row_no) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no))))
    FROM employer
)
WHERE kept_row_no IS DISTINCT FROM row_no
