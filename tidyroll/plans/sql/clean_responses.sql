-- uses: standardised_phones
SELECT * FROM standardised_phones QUALIFY row_no = min(row_no) OVER (PARTITION BY fellow_id, week)
