-- Blocked courses whose registrar state is not fully saved.
SELECT coursenumber, min(id) AS first_id, first(course_status ORDER BY id) AS course_status,
       first(course_applicability ORDER BY id) AS course_applicability, count(*) AS n_rows
FROM ledger
WHERE poststatus = 0 AND csobjectid IS NULL
  AND (course_status IS NULL OR course_applicability IS NULL)
GROUP BY coursenumber
