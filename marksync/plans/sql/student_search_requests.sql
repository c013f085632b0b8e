-- A search for each legacy email that begins no known student's email.
WITH emails AS (
    SELECT lower(rtrim(email, ' ')) AS email, count(*) AS records
    FROM (SELECT DISTINCT * FROM legacy_grades) GROUP BY 1
)
SELECT email, records,
       CAST(json_object('studentSearchCriteria', json_object(
           'email', email, 'emailIsPreferred', 'Y', 'searchType', 'begin_with')) AS VARCHAR) AS body
FROM emails e
WHERE email <> '' AND NOT EXISTS (
    SELECT 1 FROM learners l
    WHERE l.x_number IS NOT NULL AND l.email <> '' AND starts_with(lower(l.email), e.email))
