-- uses: csv_admission
SELECT file_id, dataset, record_no, column_name, value
FROM csv_cells JOIN csv_admission USING (file_id, dataset)
WHERE verdict = 'ok'
