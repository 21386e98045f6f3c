-- uses: dropped_row_ledger
SELECT dataset, coalesce(code, 'UNKNOWN') AS alc_code, count(*) AS rows_in, count(reason) AS rows_dropped,
       rows_dropped / rows_in AS drop_rate, rank() OVER (PARTITION BY dataset ORDER BY count(reason) DESC) AS drop_rank
FROM (
    SELECT 'fellows' AS dataset, row_no, alc_code AS code FROM fellows
    UNION ALL SELECT 'alc', row_no, alc_code FROM alc
    UNION ALL SELECT 'employer', row_no, alc_code FROM employer
) LEFT JOIN dropped_row_ledger USING (dataset, row_no)
GROUP BY 1, 2
