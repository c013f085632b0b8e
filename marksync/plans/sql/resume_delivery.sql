-- Requests of runs that broke off, unless answered readably or followed by a newer one of the same
-- kind, student and section.
WITH answered AS (
    SELECT DISTINCT entry_id FROM sync_replies
    WHERE CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END
),
unsent AS (
    SELECT l.*
    FROM sync_log l JOIN sync_runs r ON r.run_id = l.run_id AND r.finished_at IS NULL
    WHERE l.outcome IN ('request', 'course_update') AND l.entry_id NOT IN (SELECT entry_id FROM answered)
      AND NOT EXISTS (
          SELECT 1 FROM sync_log n
          WHERE n.entry_id > l.entry_id AND n.outcome = l.outcome
            AND n.x_number IS NOT DISTINCT FROM l.x_number
            AND n.coursenumber IS NOT DISTINCT FROM l.coursenumber
            AND n.sectionnumber IS NOT DISTINCT FROM l.sectionnumber)
)
SELECT entry_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY entry_id) AS pos, outcome,
       coursenumber, sectionnumber, x_number, csobjectid, finallettergrade, finaldate,
       CASE WHEN outcome = 'request' THEN CAST(json_object(
           'createOrUpdateStudentFinalGradeRequestDetail', json_object('studentGrade', json_object(
               'completionDate', finaldate, 'isInstructorApproved', 'Yes', 'isProgramApproved', 'Yes',
               'isRegistrarApproved', 'Yes', 'isCertificateRequirementsMet', 'Yes',
               'gradingSheet', json_object('courseSectionProfile',
                   json_object('objectId', CAST(csobjectid AS VARCHAR))),
               'student', json_object('personNumber', x_number),
               'studentGradeItems', json_object('studentGradeItem',
                   json_object('grade', finallettergrade))))) AS VARCHAR)
       ELSE CAST(json_object('updateCourseRequestDetail', json_object('course', CASE
           WHEN coursenumber IS NULL THEN json_object('associationMode', 'update', 'applicability', 'Public')
           ELSE json_object('associationMode', 'update', 'courseNumber', coursenumber,
                            'applicability', 'Public') END)) AS VARCHAR) END AS body
FROM unsent
