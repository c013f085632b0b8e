-- Registrar section id of each searched section: the lowest-position candidate (within the
-- first 250) whose course number equals the section's exactly; otherwise why it is missing.
WITH latest AS (
    SELECT coursenumber, sectionnumber, response
    FROM (SELECT DISTINCT ON (reply_id) * FROM registrar_replies WHERE kind = 'section_search')
    QUALIFY row_number() OVER (PARTITION BY coursenumber, sectionnumber
                               ORDER BY seq DESC, reply_id DESC) = 1
),
profiles AS (
    SELECT coursenumber, sectionnumber,
           CASE WHEN CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END
                THEN coalesce(
                    json_extract(response, '$.SearchCourseSectionProfileResult.courseSectionProfiles.courseSectionProfile'),
                    json_extract(response, '$.courseSectionProfiles.courseSectionProfile')) END AS p
    FROM latest
),
elements AS (
    SELECT coursenumber, sectionnumber, 0 AS pos, p AS e FROM profiles WHERE json_type(p) = 'OBJECT'
    UNION ALL
    SELECT coursenumber, sectionnumber, pos, json_extract(p, '$[' || pos || ']') AS e
    FROM (SELECT coursenumber, sectionnumber, p, unnest(range(CAST(json_array_length(p) AS BIGINT))) AS pos
          FROM profiles WHERE json_type(p) = 'ARRAY')
),
candidates AS (
    SELECT coursenumber, sectionnumber, CAST(pos AS INTEGER) AS pos,
           CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.objectId')), '-?[0-9]{1,18}')
                THEN CAST(trim(json_extract_string(e, '$.objectId')) AS BIGINT) END AS object_id,
           json_extract_string(e, '$.associatedCourse.courseNumber') AS candidate_course
    FROM elements WHERE json_type(e) = 'OBJECT'
),
searched AS (
    SELECT DISTINCT coursenumber, sectionnumber FROM registrar_replies WHERE kind = 'section_search'
),
page AS (SELECT * FROM candidates WHERE pos < 250),
matched AS (
    SELECT coursenumber, sectionnumber, arg_min(object_id, pos) AS csobjectid
    FROM (SELECT * FROM page WHERE candidate_course = coursenumber)
    GROUP BY coursenumber, sectionnumber
),
listed AS (SELECT DISTINCT coursenumber, sectionnumber FROM page)
SELECT s.coursenumber, s.sectionnumber, m.csobjectid,
       CASE WHEN m.coursenumber IS NOT NULL THEN 'resolved'
            WHEN l.coursenumber IS NOT NULL THEN 'no_exact_match'
            ELSE 'unlisted' END AS resolution
FROM searched s
LEFT JOIN matched m ON m.coursenumber = s.coursenumber AND m.sectionnumber IS NOT DISTINCT FROM s.sectionnumber
LEFT JOIN listed l ON l.coursenumber = s.coursenumber AND l.sectionnumber IS NOT DISTINCT FROM s.sectionnumber
