-- uses: standardised_phones
SELECT timezone('UTC', submitted_at)::DATE AS day, count(*) AS responses,
       count(*) FILTER (fellow_id IS NULL) AS missing_ids, count(*) FILTER (email IS NULL) AS missing_emails,
       count(phone_number) AS phones_present, count(phone_std) AS phones_standardised,
       count(phone_number) FILTER (phone_std IS NULL) AS phones_lost
FROM standardised_phones GROUP BY day
