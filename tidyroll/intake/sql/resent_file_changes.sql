-- uses: csv_ingest
WITH contents AS (
    SELECT file_id, list([column_name, value] ORDER BY column_name) FILTER (value IS NOT NULL) AS content
    FROM csv_ingest GROUP BY file_id, record_no
), resends AS (
    SELECT file_id, delivery_id, dataset, verdict, lag(file_id) OVER sent AS previous_file_id,
           lag(verdict) OVER sent AS previous_verdict, records, lag(records) OVER sent AS previous_records
    FROM csv_admission JOIN csv_files USING (file_id, dataset)
    WINDOW sent AS (PARTITION BY delivery_id, dataset ORDER BY file_id)
)
SELECT * EXCLUDE (records, previous_records),
       coalesce(records, 0) - kept AS added, coalesce(previous_records, 0) - kept AS removed
FROM (
    SELECT *, (SELECT count(*) FROM (
        SELECT content FROM contents WHERE file_id = r.file_id
        INTERSECT ALL SELECT content FROM contents WHERE file_id = r.previous_file_id)) AS kept
    FROM resends r WHERE previous_file_id IS NOT NULL
)
