-- Directory students whose email begins with a legacy email (equality included).
WITH probes AS (
    SELECT DISTINCT lower(rtrim(email)) AS probe_email FROM legacy_grades
    WHERE lower(rtrim(email)) <> ''
),
directory AS (
    SELECT id AS userid, x_number, lower(email) AS email FROM learners
    WHERE x_number IS NOT NULL AND email IS NOT NULL AND email <> ''
)
SELECT p.probe_email, d.userid, d.x_number, d.email
FROM probes p JOIN directory d ON starts_with(d.email, p.probe_email)
