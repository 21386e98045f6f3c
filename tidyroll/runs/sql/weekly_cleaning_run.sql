-- uses: audit_row_counts
SELECT dataset, output_name, rows_in, value AS rows_clean, rows_out
FROM audit_row_counts
JOIN audit_steps USING (dataset)
JOIN (VALUES ('fellows', 'fellows_cohort_clean'), ('alc', 'alc_weekly_log_clean'),
             ('survey', 'reflection_survey_clean'), ('employer', 'employer_engagement_clean')
     ) AS outputs(dataset, output_name) USING (dataset)
WHERE metric = 'clean_rows'
