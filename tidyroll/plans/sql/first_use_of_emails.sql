-- uses: response_contacts
SELECT * FROM response_contacts QUALIFY row_no = min(row_no) OVER (PARTITION BY email)
