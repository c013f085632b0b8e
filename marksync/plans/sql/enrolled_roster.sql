-- Pairs with a registrar enrolment and a student number, and whether a platform 'sis'
-- enrolment exists for the same pair.
SELECT e.courseid, e.userid, min(u.x_number) AS x_number,
       bool_or(coalesce(e2.has_sis, false)) AS has_sis
FROM (SELECT DISTINCT courseid, userid FROM enrolments WHERE source = 'registrar') e
JOIN learners u ON u.id = e.userid AND u.x_number IS NOT NULL
LEFT JOIN (SELECT DISTINCT courseid, userid, true AS has_sis FROM enrolments
           WHERE source = 'platform' AND method = 'sis') e2
       ON e2.courseid = e.courseid AND e2.userid = e.userid
GROUP BY e.courseid, e.userid
