-- uses: roster_with_contacts
SELECT *
FROM (SELECT * FROM roster_with_contacts QUALIFY email IS NULL OR row_no = min(row_no) OVER (PARTITION BY email))
QUALIFY phone_std IS NULL OR row_no = min(row_no) OVER (PARTITION BY phone_std)
