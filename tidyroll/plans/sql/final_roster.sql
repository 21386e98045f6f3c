-- uses: email_holders
SELECT * FROM email_holders QUALIFY phone_std IS NULL OR row_no = min(row_no) OVER (PARTITION BY phone_std)
