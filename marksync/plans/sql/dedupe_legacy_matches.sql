-- Legacy matches reduced to one per (email, custom section, grade, grade date): the lowest
-- ledger id, then least last and first name; numbered in report order.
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
)
SELECT email || '_' || customsectionnumber || '_' || grade || '_' || gradedate AS uniqer,
       sid, email, lastname, firstname, department, legacy_coursenumber, x_number,
       customsectionnumber, grade, gradedate,
       row_number() OVER (ORDER BY lastname NULLS FIRST, firstname NULLS FIRST,
                          email NULLS FIRST, department NULLS FIRST,
                          legacy_coursenumber NULLS FIRST, sid NULLS FIRST,
                          customsectionnumber NULLS FIRST, grade NULLS FIRST,
                          gradedate NULLS FIRST) AS pos
FROM kept
