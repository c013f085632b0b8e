-- Daily pass-program plan: as sync_letter_program.sql over the postings of
-- pass_postings.sql.
WITH p_courses_in AS (
    SELECT id AS courseid, idnumber
    FROM courses
    WHERE category IN (3, 4) AND fullname IS NOT NULL AND shortname IS NOT NULL
      AND NOT starts_with(lower(fullname), 'master ')
      AND NOT starts_with(lower(shortname), 'lccon.online')
      AND NOT starts_with(lower(shortname), 'lcres.online')
),
p_final_items AS (
    SELECT id AS itemid, courseid, coursemoduleid
    FROM grade_items
    WHERE itemtype = 'mod'
      AND (lower(rtrim(itemname)) IN ('final examination', 'final exam', 'final quiz',
                                      'final capstone', 'capstone', 'final project')
           OR starts_with(lower(rtrim(itemname)), 'final exam part '))
),
p_item_grades AS (
    SELECT f.courseid, f.coursemoduleid, g.userid, g.timemodified AS item_time
    FROM grade_grades g JOIN p_final_items f ON g.itemid = f.itemid
    WHERE g.finalgrade IS NOT NULL AND g.rawgrademax > 0
      AND g.finalgrade * 100 >= 70 * g.rawgrademax
),
p_evidence AS (
    SELECT ig.*, m.timecompleted AS completion_time,
           CASE WHEN m.timecompleted > 0 THEN m.timecompleted ELSE ig.item_time END AS ev_time
    FROM p_item_grades ig
    LEFT JOIN completions m ON m.kind = 'module' AND m.completionstate = 1
                           AND m.coursemoduleid = ig.coursemoduleid AND m.userid = ig.userid
),
p_totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.timemodified AS total_time
    FROM grade_grades g JOIN grade_items i ON g.itemid = i.id
    WHERE i.itemtype = 'course' AND g.finalgrade IS NOT NULL AND g.rawgrademax > 0
      AND g.finalgrade * 100 >= 70 * g.rawgrademax
),
p_candidates AS (
    SELECT c.courseid, c.idnumber, u.x_number, t.total, v.ev_time
    FROM p_evidence v
    JOIN p_courses_in c ON c.courseid = v.courseid
    JOIN p_totals t ON t.courseid = v.courseid AND t.userid = v.userid
    JOIN learners u ON u.id = v.userid
    WHERE u.x_number IS NOT NULL
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = v.courseid
                  AND e.userid = v.userid AND e.source = 'registrar')
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = v.courseid
                  AND e.userid = v.userid AND e.source = 'platform' AND e.method = 'sis')
      AND (coalesce(v.completion_time > 1754006400 - 60 * 86400, false)
           OR coalesce(v.item_time > 1754006400 - 60 * 86400, false)
           OR coalesce(t.total_time > 1754006400 - 60 * 86400, false))
),
p_shaped AS (
    SELECT
        idnumber || ' ' || x_number || ' ' || CAST(total AS VARCHAR) AS uniqer,
        CAST(NULL AS VARCHAR) AS name,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, 1, position('__' IN idnumber) - 1) ELSE idnumber END
            AS coursenumber,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, length(idnumber) - position('__' IN reverse(idnumber)) + 2)
             ELSE idnumber END AS sectionnumber,
        x_number,
        'Pass' AS finallettergrade,
        strftime(timezone('America/Chicago', to_timestamp(ev_time)), '%d %b %Y') AS finaldate,
        ev_time, courseid, idnumber
    FROM p_candidates
),
postings AS (
    SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate, idnumber
    FROM p_shaped
    QUALIFY row_number() OVER (
        PARTITION BY coursenumber, sectionnumber, x_number
        ORDER BY ev_time DESC NULLS LAST, uniqer DESC NULLS LAST, courseid DESC) = 1
),
latest AS (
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
listed AS (SELECT DISTINCT coursenumber, sectionnumber FROM page),
resolutions AS (
    SELECT s.coursenumber, s.sectionnumber, m.csobjectid,
           CASE WHEN m.coursenumber IS NOT NULL THEN 'resolved'
                WHEN l.coursenumber IS NOT NULL THEN 'no_exact_match'
                ELSE 'unlisted' END AS resolution
    FROM searched s
    LEFT JOIN matched m ON m.coursenumber = s.coursenumber AND m.sectionnumber IS NOT DISTINCT FROM s.sectionnumber
    LEFT JOIN listed l ON l.coursenumber = s.coursenumber AND l.sectionnumber IS NOT DISTINCT FROM s.sectionnumber
),
planned AS (
    SELECT p.*, r.csobjectid, coalesce(r.resolution, 'unlisted') AS resolution
    FROM postings p
    LEFT JOIN resolutions r ON r.coursenumber = p.coursenumber
                           AND r.sectionnumber = p.sectionnumber
),
reasoned AS (
    SELECT *,
           CASE WHEN finallettergrade IS NULL THEN 'no_letter'
                WHEN resolution = 'unlisted' THEN 'unlisted'
                WHEN resolution = 'no_exact_match' THEN 'no_exact_match'
                WHEN NOT coalesce(coursenumber || '__' || sectionnumber = idnumber, false)
                    THEN 'key_not_roundtrip' END AS held_reason
    FROM planned
)
SELECT 'request' AS outcome, coursenumber, sectionnumber, x_number, finallettergrade,
       row_number() OVER (PARTITION BY coursenumber, sectionnumber
                          ORDER BY x_number NULLS FIRST, uniqer NULLS LAST,
                                   finallettergrade NULLS LAST, finaldate NULLS LAST) AS seq,
       held_reason,
       CAST(json_object('createOrUpdateStudentFinalGradeRequestDetail', json_object(
                'studentGrade', json_object(
                    'completionDate', finaldate,
                    'isInstructorApproved', 'Yes',
                    'isProgramApproved', 'Yes',
                    'isRegistrarApproved', 'Yes',
                    'isCertificateRequirementsMet', 'Yes',
                    'gradingSheet', json_object('courseSectionProfile',
                        json_object('objectId', CAST(csobjectid AS VARCHAR))),
                    'student', json_object('personNumber', x_number),
                    'studentGradeItems', json_object('studentGradeItem',
                        json_object('grade', finallettergrade))))) AS VARCHAR) AS body
FROM reasoned WHERE held_reason IS NULL
UNION ALL
SELECT 'held', coursenumber, sectionnumber, x_number, finallettergrade, NULL, held_reason, NULL
FROM reasoned WHERE held_reason IS NOT NULL
UNION ALL
SELECT 'course_update', coursenumber, NULL, NULL, NULL, NULL, NULL,
       CAST(json_object('updateCourseRequestDetail', json_object('course', json_object(
           'associationMode', 'update', 'courseNumber', coursenumber,
           'applicability', 'Public'))) AS VARCHAR)
FROM (SELECT DISTINCT coursenumber FROM reasoned
      WHERE resolution = 'unlisted' AND coursenumber IS NOT NULL)
