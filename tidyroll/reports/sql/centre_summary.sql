-- uses: final_roster, clean_weekly_log, clean_engagements
SELECT *, fellows > 0 AND log_rows > 0 AND engagements > 0 AS in_all
FROM (
    SELECT alc_code,
           (SELECT state FROM clean_weekly_log l WHERE l.alc_code = c.alc_code AND state != ''
            GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS state,
           (SELECT count(*) FROM final_roster f WHERE f.alc_code = c.alc_code) AS fellows,
           (SELECT count(*) FROM final_roster f JOIN clean_responses r ON f.fellow_id IS NOT DISTINCT FROM r.fellow_id
            WHERE f.alc_code = c.alc_code) AS responses,
           (SELECT count(*) FROM clean_weekly_log l WHERE l.alc_code = c.alc_code) AS log_rows,
           (SELECT count(*) FROM clean_engagements e WHERE e.alc_code = c.alc_code) AS engagements
    FROM (
        SELECT alc_code FROM final_roster
        UNION SELECT alc_code FROM clean_weekly_log
        UNION SELECT alc_code FROM clean_engagements
    ) c
)
