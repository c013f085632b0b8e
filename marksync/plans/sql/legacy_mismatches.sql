-- Each distinct legacy grade record: confirmed (it links to a pending ledger row with an
-- equal grade), grade_differs (it links only to other grades) or unlinked, with the sorted
-- distinct grades of the ledger rows it links to.
WITH pending AS (
    SELECT * FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL AND reasonmodified IS NOT NULL
      AND NOT contains(lower(reasonmodified), 'not enrolled')
),
d AS (
    SELECT row_number() OVER () AS rid, *
    FROM (SELECT email, department, coursenumber, version, grade, gradedate, legacy_id,
                 firstname, lastname, enrollstart, enrollend, count(*) AS copies
          FROM legacy_grades GROUP BY ALL)
),
links AS (
    SELECT d.rid, d.grade AS legacy_grade, p.grade AS ledger_grade
    FROM d
    JOIN legacy_enrolments e ON lower(rtrim(e.email)) = lower(rtrim(d.email))
    JOIN pending p ON p.x_number = e.x_number AND p.coursenumber = e.coursename
                  AND p.customsectionnumber = e.customsectionnumber
    WHERE d.department || ' ' || d.coursenumber = p.coursenumber
      AND starts_with(p.customsectionnumber, p.coursenumber || ' ' || d.version)
),
per_record AS (
    SELECT rid, count(*) AS n,
           bool_or(coalesce(ledger_grade = legacy_grade, false)) AS confirmed,
           list_sort(list(DISTINCT ledger_grade) FILTER (WHERE ledger_grade IS NOT NULL))
               AS grades
    FROM links GROUP BY rid
)
SELECT d.email, d.department, d.coursenumber, d.version, d.grade, d.gradedate, d.legacy_id,
       d.firstname, d.lastname, d.enrollstart, d.enrollend, d.copies,
       CASE WHEN coalesce(r.confirmed, false) THEN 'confirmed'
            WHEN r.n > 0 THEN 'grade_differs' ELSE 'unlinked' END AS status,
       coalesce(r.grades, CAST([] AS VARCHAR[])) AS ledger_grades
FROM d LEFT JOIN per_record r ON r.rid = d.rid
