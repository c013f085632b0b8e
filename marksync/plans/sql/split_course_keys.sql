-- Course number (before the first '__') and section (after the last '__') of each key.
WITH parts AS (
    SELECT id, idnumber,
           CASE WHEN position('__' IN idnumber) > 0
                THEN substr(idnumber, 1, position('__' IN idnumber) - 1) ELSE idnumber END
               AS coursenumber,
           CASE WHEN position('__' IN idnumber) > 0
                THEN substr(idnumber, length(idnumber) - position('__' IN reverse(idnumber)) + 2)
                ELSE idnumber END AS sectionnumber
    FROM courses
)
SELECT id, idnumber, coursenumber, sectionnumber,
       coursenumber || '__' || sectionnumber = idnumber AS key_roundtrips
FROM parts
