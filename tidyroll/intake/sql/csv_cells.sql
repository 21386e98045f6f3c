-- uses: csv_headers, null_token_list
SELECT file_id, h.dataset, record_no, column_name, field,
       CASE WHEN field NOT IN (FROM null_token_list) THEN field END AS value
FROM (SELECT DISTINCT file_id, record_no FROM csv_fields WHERE record_no > 0)
JOIN csv_headers h USING (file_id)
LEFT JOIN csv_fields USING (file_id, record_no, position)
