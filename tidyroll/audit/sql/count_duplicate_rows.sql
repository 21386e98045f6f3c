-- uses: audit_steps
SELECT dataset, value AS duplicate_rows FROM audit_steps WHERE metric = 'duplicate_rows'
