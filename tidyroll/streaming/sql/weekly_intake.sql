-- uses: csv_admission
SELECT dataset,
       timezone('UTC', date_trunc('week', timezone('UTC', received_at) - INTERVAL 6 HOUR) + INTERVAL 6 HOUR)
           AS week_start,
       count(*) AS files, count(*) FILTER (verdict != 'ok') AS refused, coalesce(sum(records), 0)::BIGINT AS records
FROM csv_admission JOIN csv_files USING (file_id, dataset)
GROUP BY ALL
