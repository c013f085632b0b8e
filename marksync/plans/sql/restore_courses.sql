-- Saved state of each course to restore (its lowest-id qualifying row), as an update body.
WITH courses AS (
    SELECT coursenumber, first(course_status ORDER BY id) AS course_status,
           first(course_applicability ORDER BY id) AS course_applicability
    FROM ledger
    WHERE csobjectid IS NOT NULL AND undostatus = 0
      AND course_status IS NOT NULL AND course_applicability IS NOT NULL
    GROUP BY coursenumber
)
SELECT coursenumber, course_status, course_applicability,
       CAST(json_object('updateCourseRequestDetail', json_object('course', json_object(
           'associationMode', 'update', 'courseNumber', coursenumber,
           'objectStatusCode', course_status, 'applicability', course_applicability)))
            AS VARCHAR) AS body
FROM courses
