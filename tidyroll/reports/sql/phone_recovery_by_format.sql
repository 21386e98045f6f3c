-- uses: clean_responses
SELECT regexp_replace(regexp_replace(phone_number, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS present, count(phone_std) AS standardised, present - standardised AS lost,
       standardised / present AS recovery_rate,
       first(phone_number ORDER BY row_no) FILTER (phone_std IS NULL) AS lost_example
FROM clean_responses WHERE phone_number IS NOT NULL GROUP BY shape
