-- uses: audit_steps
SELECT replace(dataset, 'dedup', 'fellows') AS dataset, arg_min(value, seq) AS rows_in, arg_max(value, seq) AS rows_out
FROM audit_steps GROUP BY 1
