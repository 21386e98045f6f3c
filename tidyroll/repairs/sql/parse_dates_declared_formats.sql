WITH texts AS (
    SELECT 'fellows' AS dataset, row_no, enrollment_date AS raw_text FROM fellows
    UNION ALL SELECT 'employer', row_no, engagement_date FROM employer
), readings AS (
    SELECT *, list_filter([
        {'layout': 'iso', 'fits': regexp_full_match(raw_text, '\d{4}-\d\d?-\d\d?'),
         'moment': try_strptime(raw_text, '%Y-%m-%d')},
        ('iso_time', regexp_full_match(raw_text, '\d{4}-\d\d?-\d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
         try_strptime(raw_text, '%Y-%m-%d %H:%M:%S')),
        ('year_slash', regexp_full_match(raw_text, '\d{4}/\d\d?/\d\d?'), try_strptime(raw_text, '%Y/%m/%d')),
        ('month_first', regexp_full_match(raw_text, '\d\d?/\d\d?/\d{4}'), try_strptime(raw_text, '%m/%d/%Y')),
        ('day_first', regexp_full_match(raw_text, '\d\d?/\d\d?/\d{4}'), try_strptime(raw_text, '%d/%m/%Y')),
        ('month_name', regexp_full_match(raw_text, '\d\d? [A-Za-z]{3} \d{4}'), try_strptime(raw_text, '%d %b %Y'))
    ], lambda reading: reading.fits AND year(reading.moment) > 0) AS found
    FROM texts
)
SELECT dataset, row_no, raw_text, found[1].layout AS layout, found[1].moment AS parsed,
       coalesce(found[1].moment != found[2].moment, false) AS ambiguous
FROM readings
