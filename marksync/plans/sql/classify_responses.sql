-- Each distinct reply judged by the rule for its kind.
WITH r AS (
    SELECT DISTINCT ON (reply_id) reply_id, kind, response FROM registrar_replies
),
parsed AS (
    SELECT reply_id, kind,
           coalesce(CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END, false) AS ok,
           response
    FROM r
),
fields AS (
    SELECT reply_id, kind, ok,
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
judged AS (
    SELECT *,
           coalesce(status = 'OK', false) AS posted,
           (exc IS NOT NULL AND json_type(exc) <> 'NULL' AND code IS NOT NULL
            AND msg = '[Student already has a final grade]') AS again,
           (exc IS NULL OR json_type(exc) = 'NULL') AS no_exc
    FROM fields
)
SELECT reply_id, kind,
       CASE WHEN kind = 'grade' THEN posted OR coalesce(again, false)
            WHEN kind = 'drop' THEN ok AND no_exc
            WHEN kind = 'section_search' THEN ok AND section_profiles IS NOT NULL
                 AND json_type(section_profiles) <> 'NULL'
            WHEN kind = 'course_search' THEN ok AND course_profiles IS NOT NULL
                 AND json_type(course_profiles) <> 'NULL'
            WHEN kind = 'course_update' THEN ok AND coalesce(update_code = 'Success', false)
            ELSE false END AS success,
       CAST(CASE WHEN kind = 'grade' THEN
                     CASE WHEN posted OR coalesce(again, false) THEN 1 ELSE 0 END
                 WHEN kind = 'drop' THEN CASE WHEN ok AND no_exc THEN 1 ELSE 0 END END
            AS INTEGER) AS poststatus,
       CASE WHEN kind = 'grade' THEN
                CASE WHEN posted THEN 'posted to registrar'
                     WHEN coalesce(again, false) THEN 'posted to registrar again'
                     ELSE coalesce(msg, 'unreadable response') END
            WHEN kind = 'drop' THEN
                CASE WHEN ok AND no_exc THEN NULL ELSE coalesce(msg, 'unreadable response') END
       END AS reason
FROM judged
