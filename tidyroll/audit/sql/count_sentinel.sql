-- uses: audit_steps
SELECT dataset, value AS sentinel_rows FROM audit_steps WHERE metric = 'sentinel_rows'
