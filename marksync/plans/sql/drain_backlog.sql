-- The backlog run's plan: pending rows (unposted, with a section id, reason mentioning
-- 'active' in any case), each a drop (exact 'Withdrawal' or 'No Show') or a grade request,
-- or held when its grade date cannot be read.
WITH rows AS (
    SELECT *, strftime(coalesce(
            try_strptime(gradedate, '%Y-%m-%d'),
            try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
            try_strptime(gradedate, '%m/%d/%Y'),
            try_strptime(gradedate, '%d %b %Y')), '%d %b %Y') AS finaldate,
           CASE WHEN grade IN ('Withdrawal', 'No Show') THEN 'drop' ELSE 'grade' END AS action
    FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL
      AND coalesce(contains(lower(reasonmodified), 'active'), false)
)
SELECT id, action, finaldate,
       CASE WHEN finaldate IS NULL THEN 'held' ELSE 'request' END AS outcome,
       CASE WHEN finaldate IS NULL THEN NULL
            WHEN action = 'drop' THEN
           '<dropStudentFromSectionRequestDetail>' ||
           '<attributeValue>' || replace(replace(coalesce(x_number, ''), '&', '&amp;'), '<', '&lt;') || '</attributeValue>' ||
           '<courseNumber>' || replace(replace(coalesce(coursenumber, ''), '&', '&amp;'), '<', '&lt;') || '</courseNumber>' ||
           '<dropReason>' || replace(replace(coalesce(grade, ''), '&', '&amp;'), '<', '&lt;') || '</dropReason>' ||
           '<refundMode>' || replace(replace(coalesce('None', ''), '&', '&amp;'), '<', '&lt;') || '</refundMode>' ||
           '<dropDate>' || replace(replace(coalesce(finaldate, ''), '&', '&amp;'), '<', '&lt;') || '</dropDate>' ||
           '<matchOn>' || replace(replace(coalesce('studentNumber', ''), '&', '&amp;'), '<', '&lt;') || '</matchOn>' ||
           '<sectionNumber>' || replace(replace(coalesce(sectionnumber, ''), '&', '&amp;'), '<', '&lt;') || '</sectionNumber>' ||
           '</dropStudentFromSectionRequestDetail>'
            ELSE CAST(json_object('createOrUpdateStudentFinalGradeRequestDetail', json_object(
                'studentGrade', json_object(
                    'completionDate', finaldate,
                    'isInstructorApproved', 'Yes',
                    'isProgramApproved', 'Yes',
                    'isRegistrarApproved', 'Yes',
                    'isCertificateRequirementsMet', 'Yes',
                    'gradingSheet', json_object('courseSectionProfile',
                        json_object('objectId', CAST(csobjectid AS VARCHAR))),
                    'student', json_object('personNumber', x_number),
                    'studentGradeItems', json_object('studentGradeItem',
                        json_object('grade', grade))))) AS VARCHAR)
       END AS body
FROM rows
