-- Pending ledger grades confirmed by a legacy record (as dedupe_legacy_matches.sql keeps
-- them), one per (ledger id, normalised legacy date): a grade request dated with the legacy
-- date, or held when that date cannot be read.
WITH pending AS (
    SELECT * FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL AND reasonmodified IS NOT NULL
      AND NOT contains(lower(reasonmodified), 'not enrolled')
),
matches AS (
    SELECT p.id AS sid, lower(rtrim(g.email)) AS email, g.lastname, g.firstname, g.department,
           g.coursenumber AS legacy_coursenumber, p.x_number, p.coursenumber, p.sectionnumber,
           p.customsectionnumber, g.grade, g.gradedate
    FROM legacy_grades g
    JOIN legacy_enrolments e ON lower(rtrim(e.email)) = lower(rtrim(g.email))
    JOIN pending p ON p.x_number = e.x_number AND p.coursenumber = e.coursename
                  AND p.customsectionnumber = e.customsectionnumber
    WHERE g.grade = p.grade
      AND g.department || ' ' || g.coursenumber = p.coursenumber
      AND starts_with(p.customsectionnumber, p.coursenumber || ' ' || g.version)
),
kept AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (
        PARTITION BY email, customsectionnumber, grade, gradedate
        ORDER BY sid, lastname, firstname, department NULLS FIRST,
                 legacy_coursenumber NULLS FIRST) = 1
),
dated AS (
    SELECT DISTINCT sid, strftime(coalesce(
            try_strptime(gradedate, '%Y-%m-%d'),
            try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
            try_strptime(gradedate, '%m/%d/%Y'),
            try_strptime(gradedate, '%d %b %Y')), '%d %b %Y') AS finaldate FROM kept
)
SELECT l.id, l.x_number, l.coursenumber, l.sectionnumber, l.grade, d.finaldate,
       CASE WHEN d.finaldate IS NULL THEN 'held' ELSE 'request' END AS outcome,
       CASE WHEN d.finaldate IS NOT NULL THEN
           CAST(json_object('createOrUpdateStudentFinalGradeRequestDetail', json_object(
                'studentGrade', json_object(
                    'completionDate', d.finaldate,
                    'isInstructorApproved', 'Yes',
                    'isProgramApproved', 'Yes',
                    'isRegistrarApproved', 'Yes',
                    'isCertificateRequirementsMet', 'Yes',
                    'gradingSheet', json_object('courseSectionProfile',
                        json_object('objectId', CAST(l.csobjectid AS VARCHAR))),
                    'student', json_object('personNumber', l.x_number),
                    'studentGradeItems', json_object('studentGradeItem',
                        json_object('grade', l.grade))))) AS VARCHAR)
       END AS body
FROM dated d JOIN ledger l ON l.id = d.sid
