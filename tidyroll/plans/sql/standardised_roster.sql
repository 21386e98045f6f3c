-- uses: filled_centre_codes, tidied_states, parsed_enrolment_dates
SELECT f.* REPLACE (tidied AS state, parsed AS enrollment_date)
FROM filled_centre_codes f JOIN tidied_states USING (row_no) JOIN parsed_enrolment_dates USING (row_no)
