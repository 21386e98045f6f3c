-- uses: audit_steps
SELECT dataset, value AS dates_unparsed FROM audit_steps WHERE metric = 'dates_unparsed'
