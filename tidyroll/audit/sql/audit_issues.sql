-- uses: audit_steps
WITH counts AS (SELECT list(value ORDER BY seq) AS n FROM audit_steps)
SELECT seq, dataset, message
FROM counts, LATERAL (VALUES
    (1, 'fellows', nullif(n[5], 0) || ' fully duplicate rows dropped'),
    (2, 'fellows', 'state names normalised to title-case'),
    (3, 'fellows', nullif(n[6], 0) || ' missing alc_code filled with UNKNOWN'),
    (4, 'fellows', nullif(n[7], 0) || ' enrollment_date values could not be parsed'),
    (5, 'fellows', nullif(n[8], 0) || ' duplicate fellow_ids — kept first occurrence'),
    (6, 'alc', nullif(n[10], 0) || ' duplicate rows dropped'),
    (7, 'alc', nullif(n[11], 0) || ' rows with week_number=99 removed (out-of-range sentinel)'),
    (8, 'alc', nullif(n[12], 0) || ' missing alc_code filled with UNKNOWN'),
    (9, 'survey', nullif(n[14], 0) || ' duplicate fellow_id+week rows — kept first response'),
    (10, 'survey', concat('phone: ', n[16], '/', n[15], ' standardised to 234XXXXXXXXXX',
                          '; ' || nullif(n[15] - n[16], 0) || ' could not be recovered (set to null)')),
    (11, 'employer', nullif(n[18], 0) || ' duplicate rows dropped'),
    (12, 'employer', nullif(n[19], 0) || ' missing alc_code filled with UNKNOWN'),
    (13, 'dedup', nullif(n[21], 0) || ' fellows removed as email duplicates'),
    (14, 'dedup', nullif(n[23], 0) || ' fellows removed as phone duplicates'),
    (15, 'dedup', 'fellows: ' || n[9] || ' → ' || n[24] || ' after full dedup')
) AS issues(seq, dataset, message)
WHERE message IS NOT NULL
