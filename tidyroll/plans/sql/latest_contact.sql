-- uses: clean_responses
SELECT row_no, fellow_id, week, phone_std, email
FROM clean_responses
WHERE phone_std IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fellow_id ORDER BY week DESC NULLS LAST) = 1
