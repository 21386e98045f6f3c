-- uses: audit_steps
SELECT dataset, metric, value FROM audit_steps WHERE metric IN ('duplicate_keys', 'email_drops', 'phone_drops')
