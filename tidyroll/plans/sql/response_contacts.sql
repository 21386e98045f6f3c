-- uses: standardised_phones
SELECT row_no, fellow_id, week, phone_std, email FROM standardised_phones
