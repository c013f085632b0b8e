-- The next ledger after lookup mode: sections of unposted rows without a section id are
-- resolved from the latest section-search reply, and each resolved id is written to every
-- row of the section with reason 'csobjectid fetched' at 2025-07-31 19:00:00 (Chicago).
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
    SELECT DISTINCT coursenumber, sectionnumber FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NULL
),
page AS (SELECT * FROM candidates WHERE pos < 250),
matched AS (
    SELECT coursenumber, sectionnumber, arg_min(object_id, pos) AS csobjectid
    FROM (SELECT * FROM page WHERE candidate_course = coursenumber)
    GROUP BY coursenumber, sectionnumber
),
listed AS (SELECT DISTINCT coursenumber, sectionnumber FROM page),
resolved AS (
    SELECT s.coursenumber, s.sectionnumber, m.csobjectid
    FROM searched s JOIN matched m
      ON m.coursenumber = s.coursenumber AND m.sectionnumber = s.sectionnumber
)
SELECT l.id, l.x_number, l.coursenumber, l.sectionnumber, l.customsectionnumber,
       CASE WHEN r.coursenumber IS NULL THEN l.csobjectid ELSE r.csobjectid END AS csobjectid,
       l.grade, l.gradedate, l.poststatus, l.timeposted,
       CASE WHEN r.coursenumber IS NULL THEN l.reasonmodified ELSE 'csobjectid fetched' END
           AS reasonmodified,
       CASE WHEN r.coursenumber IS NULL THEN l.timemodified
            ELSE TIMESTAMP '2025-07-31 19:00:00' END AS timemodified,
       l.course_status, l.course_applicability, l.undostatus
FROM ledger l
LEFT JOIN resolved r ON r.coursenumber = l.coursenumber AND r.sectionnumber = l.sectionnumber
