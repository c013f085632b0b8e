-- The final-grade upsert body of every pending ledger row with a section id; every value a
-- JSON string, NULL written as null.
SELECT id, json_object('createOrUpdateStudentFinalGradeRequestDetail', json_object(
    'studentGrade', json_object(
        'completionDate', strftime(coalesce(
            try_strptime(gradedate, '%Y-%m-%d'),
            try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
            try_strptime(gradedate, '%m/%d/%Y'),
            try_strptime(gradedate, '%d %b %Y')), '%d %b %Y'),
        'isInstructorApproved', 'Yes',
        'isProgramApproved', 'Yes',
        'isRegistrarApproved', 'Yes',
        'isCertificateRequirementsMet', 'Yes',
        'gradingSheet', json_object('courseSectionProfile',
                                    json_object('objectId', CAST(csobjectid AS VARCHAR))),
        'student', json_object('personNumber', x_number),
        'studentGradeItems', json_object('studentGradeItem', json_object('grade', grade)))))
    AS body
FROM ledger WHERE poststatus = 0 AND csobjectid IS NOT NULL
