-- uses: audit_issues, audit_row_counts
WITH stages AS (
    SELECT *
    FROM (VALUES ('fellows', 4), ('alc', 6), ('survey', 8), ('employer', 10), ('dedup', 12)) AS t(dataset, step)
)
SELECT 'status' AS path, 'SUCCESS' AS value
UNION ALL SELECT 'rows_in.' || dataset, rows_in::VARCHAR FROM audit_row_counts
UNION ALL SELECT 'rows_out.' || dataset, rows_out::VARCHAR FROM audit_row_counts
UNION ALL SELECT 'issues_summary.' || (row_number() OVER (ORDER BY seq) - 1), message FROM audit_issues
UNION ALL
SELECT format('steps.{}.{}_raw_rows', seq - 1, dataset), value::VARCHAR FROM audit_steps WHERE metric = 'raw_rows'
UNION ALL
SELECT format('steps.{}.{}_issues.{}', step, dataset, row_number() OVER (PARTITION BY dataset ORDER BY seq) - 1),
       message
FROM audit_issues JOIN stages USING (dataset)
UNION ALL
SELECT format('steps.{}.{}_{}', step + 1, replace(dataset, 'dedup', 'fellows'), metric), value::VARCHAR
FROM audit_steps JOIN stages USING (dataset) WHERE metric IN ('clean_rows', 'final_rows')
