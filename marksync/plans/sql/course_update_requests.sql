-- One course update per distinct saved (course, status, applicability) with something to
-- set; an unset field is left out of the body.
WITH states AS (
    SELECT DISTINCT coursenumber, course_status, course_applicability FROM ledger
    WHERE course_status IS NOT NULL OR course_applicability IS NOT NULL
)
SELECT coursenumber, course_status, course_applicability,
       json_object('updateCourseRequestDetail', json_object('course',
           CASE WHEN course_status IS NULL
                THEN json_object('associationMode', 'update', 'courseNumber', coursenumber,
                                 'applicability', course_applicability)
                WHEN course_applicability IS NULL
                THEN json_object('associationMode', 'update', 'courseNumber', coursenumber,
                                 'objectStatusCode', course_status)
                ELSE json_object('associationMode', 'update', 'courseNumber', coursenumber,
                                 'objectStatusCode', course_status,
                                 'applicability', course_applicability) END)) AS body
FROM states
