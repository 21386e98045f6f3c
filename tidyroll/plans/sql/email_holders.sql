-- uses: roster_with_contacts
SELECT * FROM roster_with_contacts QUALIFY row_no = min(row_no) OVER (PARTITION BY email)
