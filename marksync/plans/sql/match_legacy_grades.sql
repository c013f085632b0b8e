-- Legacy grades linked through legacy enrolments (email, ignoring case and trailing spaces)
-- to pending ledger rows they confirm: same student, course, custom section and grade, with
-- the custom section starting '<course> <version>'.
WITH pending AS (
    SELECT * FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL AND reasonmodified IS NOT NULL
      AND NOT contains(lower(reasonmodified), 'not enrolled')
)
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
