SELECT row_no, enrollment_date,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND enrollment_date[:4] != '0000'
            THEN try_strptime(enrollment_date, '%Y-%m-%d') END AS parsed
FROM fellows
