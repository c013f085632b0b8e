-- Pending and posted counts after each UTC day of grade and drop replies, settling each
-- day's latest reply per ledger id on top of the previous day, and the rows each day changed.
WITH r AS (
    SELECT DISTINCT ON (reply_id) * FROM registrar_replies
),
parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END, false) AS ok
    FROM r
),
fields AS (
    SELECT *,
           CASE WHEN ok THEN json_extract_string(response,
                '$.createOrUpdateStudentFinalGradeResult.status') END AS status,
           CASE WHEN ok THEN json_extract(response, '$.SRSException') END AS exc,
           CASE WHEN ok THEN json_extract_string(response, '$.SRSException.errorCode') END AS code,
           CASE WHEN ok THEN json_extract_string(response, '$.SRSException.message') END AS msg,
           CASE WHEN ok THEN json_extract_string(response,
                '$.updateCourseResult.responseCode') END AS update_code,
           CASE WHEN ok THEN coalesce(
                json_extract(response,
                    '$.SearchCourseSectionProfileResult.courseSectionProfiles.courseSectionProfile'),
                json_extract(response, '$.courseSectionProfiles.courseSectionProfile')) END
               AS section_profiles,
           CASE WHEN ok THEN json_extract(response,
                '$.searchCourseResult.courseProfiles.courseProfile') END AS course_profiles
    FROM parsed
),
flags AS (
    SELECT *,
           coalesce(status = 'OK', false) AS posted,
           coalesce(exc IS NOT NULL AND json_type(exc) <> 'NULL' AND code IS NOT NULL
                    AND msg = '[Student already has a final grade]', false) AS again,
           (exc IS NULL OR json_type(exc) = 'NULL') AS no_exc
    FROM fields
),
judged AS (
    SELECT *,
           CASE WHEN kind = 'grade' THEN posted OR again
                WHEN kind = 'drop' THEN ok AND no_exc
                WHEN kind = 'section_search' THEN ok AND section_profiles IS NOT NULL
                     AND json_type(section_profiles) <> 'NULL'
                WHEN kind = 'course_search' THEN ok AND course_profiles IS NOT NULL
                     AND json_type(course_profiles) <> 'NULL'
                WHEN kind = 'course_update' THEN ok AND coalesce(update_code = 'Success', false)
                ELSE false END AS success,
           CAST(CASE WHEN kind = 'grade' THEN CASE WHEN posted OR again THEN 1 ELSE 0 END
                     WHEN kind = 'drop' THEN CASE WHEN ok AND no_exc THEN 1 ELSE 0 END END
                AS INTEGER) AS poststatus,
           CASE WHEN kind = 'grade' THEN
                    CASE WHEN posted THEN 'posted to registrar'
                         WHEN again THEN 'posted to registrar again'
                         ELSE coalesce(msg, 'unreadable response') END
                WHEN kind = 'drop' THEN
                    CASE WHEN ok AND no_exc THEN NULL ELSE coalesce(msg, 'unreadable response') END
           END AS reason
    FROM flags
),
daily AS (
    SELECT sid, CAST(received_at AS DATE) AS day, poststatus FROM judged
    WHERE kind IN ('grade', 'drop') AND sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid, CAST(received_at AS DATE)
                               ORDER BY seq DESC, reply_id DESC) = 1
),
days AS (
    SELECT DISTINCT CAST(received_at AS DATE) AS day FROM judged
    WHERE kind IN ('grade', 'drop') AND sid IS NOT NULL
),
steps AS (
    SELECT d.day, d.poststatus,
           coalesce(lag(d.poststatus) OVER (PARTITION BY d.sid ORDER BY d.day), l.poststatus)
               AS before
    FROM daily d JOIN ledger l ON l.id = d.sid
),
per_day AS (
    SELECT day,
           sum(CAST(poststatus = 0 AS INTEGER) - CAST(before = 0 AS INTEGER)) AS dp,
           sum(CAST(poststatus = 1 AS INTEGER) - CAST(before = 1 AS INTEGER)) AS dq,
           count(*) FILTER (WHERE poststatus IS DISTINCT FROM before) AS changed
    FROM steps GROUP BY day
),
start AS (
    SELECT count(*) FILTER (WHERE poststatus = 0) AS p0,
           count(*) FILTER (WHERE poststatus = 1) AS q0
    FROM ledger
)
SELECT d.day,
       CAST(s.p0 + sum(coalesce(p.dp, 0)) OVER (ORDER BY d.day) AS BIGINT) AS pending,
       CAST(s.q0 + sum(coalesce(p.dq, 0)) OVER (ORDER BY d.day) AS BIGINT) AS posted,
       CAST(coalesce(p.changed, 0) AS BIGINT) AS changed
FROM days d LEFT JOIN per_day p ON p.day = d.day, start s
