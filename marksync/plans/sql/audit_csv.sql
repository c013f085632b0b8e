-- One audit line per backlog grade request that has a grade reply (the latest grade or drop
-- reply per ledger id), with the ledger rule's status and reason and elapsed to 2 places.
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
planned AS (
    SELECT id, x_number, coursenumber, sectionnumber, csobjectid, grade,
           strftime(coalesce(
            try_strptime(gradedate, '%Y-%m-%d'),
            try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
            try_strptime(gradedate, '%m/%d/%Y'),
            try_strptime(gradedate, '%d %b %Y')), '%d %b %Y') AS finaldate
    FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL
      AND coalesce(contains(lower(reasonmodified), 'active'), false)
      AND NOT coalesce(grade IN ('Withdrawal', 'No Show'), false)
),
latest AS (
    SELECT * FROM judged WHERE kind IN ('grade', 'drop') AND sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY seq DESC, reply_id DESC) = 1
)
SELECT p.id, p.x_number, p.coursenumber, p.sectionnumber, p.csobjectid, p.grade, p.finaldate,
       r.poststatus, r.reason,
       CAST(round(CAST(CAST(r.elapsed AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS elapsed
FROM planned p JOIN latest r ON r.sid = p.id AND r.kind = 'grade'
WHERE p.finaldate IS NOT NULL
