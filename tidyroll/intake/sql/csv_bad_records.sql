-- uses: csv_cells
WITH records AS (
    SELECT file_id, dataset, record_no, bool_or(unclosed) AS unclosed,
           count(*) - first_value(count(*)) OVER (PARTITION BY file_id ORDER BY record_no) AS surplus
    FROM csv_fields GROUP BY file_id, dataset, record_no
), numbers AS (
    SELECT file_id, record_no, value FROM csv_cells
    WHERE (dataset, column_name) IN (('fellows', 'cohort_number'), ('alc', 'week_number'))
      AND NOT regexp_full_match(value, '-?[0-9]{1,18}(\.0)?')
)
SELECT file_id, dataset, record_no,
       CASE WHEN unclosed THEN 'unclosed_quote' WHEN surplus > 0 THEN 'too_many_fields'
            WHEN value IS NOT NULL THEN 'bad_number' END AS problem,
       CASE WHEN problem = 'too_many_fields' THEN surplus END AS surplus_fields,
       CASE WHEN problem = 'bad_number' THEN value END AS bad_value
FROM records LEFT JOIN numbers USING (file_id, record_no)
WHERE problem IS NOT NULL
