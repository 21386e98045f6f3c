-- uses: standardised_roster
SELECT * FROM standardised_roster QUALIFY row_no = min(row_no) OVER (PARTITION BY fellow_id)
