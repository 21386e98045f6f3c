-- uses: csv_fields
SELECT file_id, dataset, field AS column_name, min(position) AS position
FROM csv_fields WHERE record_no = 0 GROUP BY ALL
