-- uses: final_roster
SELECT fellow_id,
       if(EXISTS (FROM clean_roster c WHERE c.fellow_id = r.fellow_id),
          'removed_as_duplicate', 'not_on_roster') AS reason,
       count(*) AS responses, min(week) AS first_week, max(week) AS last_week,
       (SELECT arg_min(f.fellow_id, f.row_no) FROM final_roster f
        WHERE translate(trim(f.fellow_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(r.fellow_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) AS likely_id
FROM clean_responses r ANTI JOIN final_roster USING (fellow_id)
WHERE fellow_id IS NOT NULL
GROUP BY fellow_id
