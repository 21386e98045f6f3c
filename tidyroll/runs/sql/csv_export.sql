-- uses: clean_responses
SELECT row_number() OVER (ORDER BY row_no) AS position, nullif(fellow_id, '') AS fellow_id, week::VARCHAR AS week,
       nullif(phone_number, '') AS phone_number, nullif(email, '') AS email,
       strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m-%d %H:%M:%S') AS submitted_at,
       rating::VARCHAR AS rating, nullif(reflection, '') AS reflection, phone_std
FROM clean_responses
