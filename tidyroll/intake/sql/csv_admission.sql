-- uses: csv_bad_records
WITH facts AS (
    SELECT file_id, dataset, content IS NULL AS lost, header, problems, last_record,
           list_sort(list_filter(
               CASE dataset
                   WHEN 'fellows' THEN ['fellow_id', 'state', 'alc_code', 'cohort_number', 'track', 'enrollment_date',
                                        'completion_status', 'certification_status']
                   WHEN 'alc' THEN ['week_number', 'alc_code', 'state']
                   WHEN 'employer' THEN ['alc_code']
               END, lambda name: NOT list_contains(header, name))) AS absent
    FROM csv_files
    LEFT JOIN (SELECT file_id, list(column_name) AS header FROM csv_headers GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, list(problem) AS problems FROM csv_bad_records GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, max(record_no) AS last_record FROM csv_fields GROUP BY ALL) USING (file_id)
)
SELECT file_id, dataset,
       CASE WHEN lost THEN 'missing_file'
            WHEN list_has_any(problems, ['unclosed_quote', 'too_many_fields']) THEN 'malformed'
            WHEN header IS NULL THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN dataset = 'fellows' AND list_has_any(header, ['email', 'phone_std']) THEN 'reserved_column'
            WHEN problems IS NOT NULL THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'missing_columns' THEN array_to_string(absent, ',') END AS missing,
       CASE WHEN verdict = 'ok' THEN last_record END AS records
FROM facts
