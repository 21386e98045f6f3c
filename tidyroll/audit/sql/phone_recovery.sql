-- uses: clean_responses
SELECT count(phone_number) AS present, count(phone_std) AS standardised, present - standardised AS lost
FROM clean_responses
