-- uses: csv_admission
WITH readable AS (
    SELECT file_id, received_at, count(*) OVER (PARTITION BY dataset) AS all_files
    FROM csv_admission JOIN csv_files USING (file_id, dataset)
    WHERE verdict NOT IN ('missing_file', 'malformed', 'empty')
)
SELECT dataset, column_name, count(DISTINCT file_id) AS files, max(all_files) - files AS files_without,
       count(DISTINCT position) AS positions, min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE WHEN count(value) = 0 THEN 'none'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS value_type
FROM csv_headers JOIN readable USING (file_id) LEFT JOIN csv_cells USING (file_id, dataset, column_name)
GROUP BY dataset, column_name
