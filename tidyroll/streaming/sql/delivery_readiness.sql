WITH uploads AS (
    SELECT delivery_id, dataset, received_at, content IS NOT NULL AS arrived FROM csv_files
    UNION ALL SELECT delivery_id, 'survey', received_at, content IS NOT NULL FROM workbook_files
), needs AS (
    SELECT delivery_id, min(received_at) AS first_received_at,
           unnest(['alc', 'employer', 'fellows', 'survey']) AS dataset
    FROM uploads GROUP BY delivery_id
), present AS (
    SELECT delivery_id, dataset, min(received_at) AS since FROM uploads WHERE arrived GROUP BY ALL
)
SELECT delivery_id, first_received_at, CASE WHEN count(since) = 4 THEN max(since) END AS ready_at,
       string_agg(dataset, ',' ORDER BY dataset) FILTER (since IS NULL) AS waiting_for,
       CASE WHEN ready_at IS NULL THEN 'incomplete'
            WHEN ready_at <= first_received_at + INTERVAL 24 HOUR THEN 'on_time' ELSE 'late' END AS status
FROM needs LEFT JOIN present USING (delivery_id, dataset)
GROUP BY delivery_id, first_received_at
