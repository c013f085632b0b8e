-- Sections whose section-search replies, each resolved on its own (first exact course match
-- within the first 250 candidates), give more than one registrar id.
WITH latest AS (
    SELECT DISTINCT ON (reply_id) coursenumber, sectionnumber, reply_id, response
    FROM registrar_replies WHERE kind = 'section_search'
),
profiles AS (
    SELECT coursenumber, sectionnumber, reply_id,
           CASE WHEN CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END
                THEN coalesce(
                    json_extract(response, '$.SearchCourseSectionProfileResult.courseSectionProfiles.courseSectionProfile'),
                    json_extract(response, '$.courseSectionProfiles.courseSectionProfile')) END AS p
    FROM latest
),
elements AS (
    SELECT coursenumber, sectionnumber, reply_id, 0 AS pos, p AS e FROM profiles WHERE json_type(p) = 'OBJECT'
    UNION ALL
    SELECT coursenumber, sectionnumber, reply_id, pos, json_extract(p, '$[' || pos || ']') AS e
    FROM (SELECT coursenumber, sectionnumber, reply_id, p, unnest(range(CAST(json_array_length(p) AS BIGINT))) AS pos
          FROM profiles WHERE json_type(p) = 'ARRAY')
),
candidates AS (
    SELECT coursenumber, sectionnumber, reply_id, CAST(pos AS INTEGER) AS pos,
           CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.objectId')), '-?[0-9]{1,18}')
                THEN CAST(trim(json_extract_string(e, '$.objectId')) AS BIGINT) END AS object_id,
           json_extract_string(e, '$.associatedCourse.courseNumber') AS candidate_course
    FROM elements WHERE json_type(e) = 'OBJECT'
),
per_reply AS (
    SELECT coursenumber, sectionnumber, reply_id, arg_min(object_id, pos) AS csobjectid
    FROM candidates WHERE pos < 250 AND candidate_course = coursenumber
    GROUP BY coursenumber, sectionnumber, reply_id
)
SELECT coursenumber, sectionnumber, count(*) AS resolved_replies,
       list_sort(list(DISTINCT csobjectid) FILTER (WHERE csobjectid IS NOT NULL)) AS csobjectids
FROM per_reply GROUP BY coursenumber, sectionnumber
HAVING count(DISTINCT csobjectid) > 1
