-- uses: state_forms
SELECT row_no, state, tidy AS tidied
FROM fellows LEFT JOIN state_forms ON typed = state
