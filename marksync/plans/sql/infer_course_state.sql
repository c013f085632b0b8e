-- Registrar state of blocked courses from course-search probes: applicability from the
-- round-1 unfiltered search; status from the round-1 Active-only search for Public courses
-- and from the round-2 re-probe for Internal ones (NULL without one).
WITH blocked AS (
    SELECT DISTINCT coursenumber FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NULL
      AND (course_status IS NULL OR course_applicability IS NULL)
),
probes AS (
    SELECT coursenumber, coalesce(active_only, false) AS active, round, response,
           coalesce(CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END, false) AS ok
    FROM (SELECT DISTINCT ON (reply_id) * FROM registrar_replies WHERE kind = 'course_search')
    QUALIFY row_number() OVER (PARTITION BY coursenumber, active_only, round
                               ORDER BY seq DESC, reply_id DESC) = 1
),
profiles AS (
    SELECT coursenumber, active, round,
           CASE WHEN ok THEN
               CASE WHEN json_type(json_extract(response, '$.searchCourseResult.courseProfiles.courseProfile')) = 'ARRAY'
                    THEN json_extract(response, '$.searchCourseResult.courseProfiles.courseProfile[0]')
                    ELSE json_extract(response, '$.searchCourseResult.courseProfiles.courseProfile') END
           END AS p
    FROM probes
),
present AS (
    SELECT coursenumber, active, round,
           p IS NOT NULL AND json_type(p) = 'OBJECT' AS has_profile,
           CASE WHEN json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.applicability') END AS appl
    FROM profiles
),
per_course AS (
    SELECT coursenumber,
           bool_or(coalesce(appl = 'Public', false)) FILTER (WHERE NOT active AND round = 1) AS is_public,
           bool_or(has_profile) FILTER (WHERE active AND round = 1) AS r1_active,
           bool_or(has_profile) FILTER (WHERE active AND round = 2) AS r2_active
    FROM present GROUP BY coursenumber
),
observed AS (
    SELECT c.coursenumber,
           CASE WHEN coalesce(c.is_public, false)
                THEN CASE WHEN coalesce(c.r1_active, false) THEN 'Active' ELSE 'Inactive' END
                ELSE CASE WHEN c.r2_active THEN 'Active' WHEN NOT c.r2_active THEN 'Inactive' END
           END AS course_status,
           CASE WHEN coalesce(c.is_public, false) THEN 'Public' ELSE 'Internal' END
               AS course_applicability
    FROM per_course c JOIN blocked b ON b.coursenumber = c.coursenumber
)
SELECT coursenumber, course_status, course_applicability FROM observed
