-- Courses whose update to Public was accepted, that no restore has set back or will set back.
WITH opened AS (
    SELECT l.coursenumber, min(r.received_at) AS opened_at
    FROM sync_log l JOIN sync_replies r ON r.entry_id = l.entry_id
    WHERE l.outcome = 'course_update' AND l.coursenumber IS NOT NULL
      AND CASE WHEN json_valid(r.response)
               THEN json_extract_string(r.response, '$.updateCourseResult.responseCode') = 'Success' END
    GROUP BY l.coursenumber
)
SELECT o.coursenumber, o.opened_at,
       (SELECT count(*) FROM ledger g WHERE g.coursenumber = o.coursenumber) AS ledger_rows,
       (SELECT arg_min(course_applicability, id) FROM ledger g
        WHERE g.coursenumber = o.coursenumber AND course_applicability IS NOT NULL) AS saved_applicability
FROM opened o
WHERE NOT EXISTS (
    SELECT 1 FROM ledger g
    WHERE g.coursenumber = o.coursenumber
      AND (undostatus = 1 OR csobjectid IS NOT NULL AND undostatus = 0
           AND course_status IS NOT NULL AND course_applicability IS NOT NULL))
