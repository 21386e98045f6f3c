-- uses: response_contacts
SELECT * FROM response_contacts WHERE phone_std IS NOT NULL
