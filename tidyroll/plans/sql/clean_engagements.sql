-- uses: distinct_engagements
SELECT * REPLACE (coalesce(alc_code, 'UNKNOWN') AS alc_code) FROM distinct_engagements
