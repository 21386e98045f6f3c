-- uses: response_contacts
SELECT * FROM response_contacts QUALIFY phone_std IS NULL OR row_no = min(row_no) OVER (PARTITION BY phone_std)
