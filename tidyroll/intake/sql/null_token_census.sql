-- uses: csv_admission
SELECT dataset, column_name, field AS token, value IS NULL AS becomes_null, count(*) AS cells,
       count(DISTINCT file_id) AS files
FROM csv_cells JOIN csv_admission USING (file_id, dataset)
WHERE verdict = 'ok'
  AND translate(trim(field, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      IN (SELECT lower(token) FROM null_token_list)
GROUP BY ALL
