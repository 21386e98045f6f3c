-- uses: audit_steps
SELECT dataset, value AS codes_filled FROM audit_steps WHERE metric = 'codes_filled'
