-- Courses whose key cannot post on schedule, with the first problem that applies.
WITH checked AS (
    SELECT id, idnumber,
           CASE WHEN idnumber IS NULL THEN 'null'
                WHEN idnumber = '' THEN 'empty'
                WHEN position('__' IN idnumber) = 0 THEN 'no_delimiter'
                WHEN (length(idnumber) - length(replace(idnumber, '__', ''))) / 2 > 1
                    THEN 'several_delimiters'
                WHEN regexp_matches(idnumber, '^\s|\s$') THEN 'untrimmed'
           END AS problem,
           CASE WHEN position('__' IN idnumber) > 0
                THEN substr(idnumber, 1, position('__' IN idnumber) - 1) ELSE idnumber END
               AS coursenumber,
           CASE WHEN position('__' IN idnumber) > 0
                THEN substr(idnumber, length(idnumber) - position('__' IN reverse(idnumber)) + 2)
                ELSE idnumber END AS sectionnumber
    FROM courses
)
SELECT id, idnumber, problem, coursenumber, sectionnumber FROM checked WHERE problem IS NOT NULL
