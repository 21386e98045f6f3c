-- uses: dropped_row_ledger, final_roster, clean_weekly_log, clean_engagements
WITH drops AS (SELECT dataset || ' ' || reason AS rule FROM dropped_row_ledger)
SELECT 1 AS seq, 'fellows' AS dataset, 'raw_rows' AS metric, count(*) AS value FROM fellows
UNION ALL SELECT 2, 'alc', 'raw_rows', count(*) FROM alc
UNION ALL SELECT 3, 'survey', 'raw_rows', count(*) FROM survey
UNION ALL SELECT 4, 'employer', 'raw_rows', count(*) FROM employer
UNION ALL SELECT 5, 'fellows', 'duplicate_rows', count(*) FROM drops WHERE rule = 'fellows duplicate_row'
UNION ALL SELECT 6, 'fellows', 'codes_filled', count(*) FROM distinct_enrolments WHERE alc_code IS NULL
UNION ALL SELECT 7, 'fellows', 'dates_unparsed', count(*)
          FROM distinct_enrolments JOIN parsed_enrolment_dates USING (row_no) WHERE parsed IS NULL
UNION ALL SELECT 8, 'fellows', 'duplicate_keys', count(*) FROM drops WHERE rule = 'fellows duplicate_key'
UNION ALL SELECT 9, 'fellows', 'clean_rows', count(*) FROM clean_roster
UNION ALL SELECT 10, 'alc', 'duplicate_rows', count(*) FROM drops WHERE rule = 'alc duplicate_row'
UNION ALL SELECT 11, 'alc', 'sentinel_rows', count(*) FROM drops WHERE rule = 'alc sentinel_week'
UNION ALL SELECT 12, 'alc', 'codes_filled', count(*)
          FROM distinct_log WHERE alc_code IS NULL AND week_number IS DISTINCT FROM 99
UNION ALL SELECT 13, 'alc', 'clean_rows', count(*) FROM clean_weekly_log
UNION ALL SELECT 14, 'survey', 'duplicate_keys', count(*) FROM drops WHERE rule = 'survey duplicate_key'
UNION ALL SELECT 15, 'survey', 'phones_present', count(phone_number) FROM clean_responses
UNION ALL SELECT 16, 'survey', 'phones_standardised', count(phone_std) FROM clean_responses
UNION ALL SELECT 17, 'survey', 'clean_rows', count(*) FROM clean_responses
UNION ALL SELECT 18, 'employer', 'duplicate_rows', count(*) FROM drops WHERE rule = 'employer duplicate_row'
UNION ALL SELECT 19, 'employer', 'codes_filled', count(*) FROM distinct_engagements WHERE alc_code IS NULL
UNION ALL SELECT 20, 'employer', 'clean_rows', count(*) FROM clean_engagements
UNION ALL SELECT 21, 'dedup', 'email_drops', count(*) FROM drops WHERE rule LIKE '%email'
UNION ALL SELECT 22, 'dedup', 'null_email_drops', count(*) FROM drops WHERE rule = 'fellows missing_email'
UNION ALL SELECT 23, 'dedup', 'phone_drops', count(*) FROM drops WHERE rule = 'fellows duplicate_phone'
UNION ALL SELECT 24, 'dedup', 'final_rows', count(*) FROM final_roster
