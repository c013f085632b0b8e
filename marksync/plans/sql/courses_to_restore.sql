-- Opened courses, since resolved, whose saved state is still to be sent back.
SELECT coursenumber, min(id) AS first_id, first(course_status ORDER BY id) AS course_status,
       first(course_applicability ORDER BY id) AS course_applicability, count(*) AS n_rows
FROM ledger
WHERE csobjectid IS NOT NULL AND undostatus = 0
  AND course_status IS NOT NULL AND course_applicability IS NOT NULL
GROUP BY coursenumber
