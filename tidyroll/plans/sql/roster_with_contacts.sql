-- uses: clean_roster, latest_contact
SELECT r.*, c.phone_std, c.email
FROM clean_roster r LEFT JOIN latest_contact c ON r.fellow_id IS NOT DISTINCT FROM c.fellow_id
