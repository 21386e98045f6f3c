-- uses: clean_responses
SELECT * FROM (
    SELECT row_no, fellow_id, submitted_at, unnest(['email', 'phone']) AS kind, unnest([email, phone_std]) AS value
    FROM clean_responses
)
WHERE fellow_id IS NOT NULL AND value IS NOT NULL
