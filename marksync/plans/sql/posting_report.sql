-- Each grade request's latest reply with its result or error fields; the message loses
-- surrounding '[' and then ']'.
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM registrar_replies WHERE kind = 'grade'),
latest AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END, false) AS ok
    FROM r
    QUALIFY row_number() OVER (
        PARTITION BY sid, CASE WHEN sid IS NULL THEN x_number END,
                     CASE WHEN sid IS NULL THEN coursenumber END,
                     CASE WHEN sid IS NULL THEN sectionnumber END
        ORDER BY seq DESC, reply_id DESC) = 1
)
SELECT sid, x_number, coursenumber, sectionnumber, seq,
       CASE WHEN ok THEN json_extract_string(response, '$.createOrUpdateStudentFinalGradeResult.status') END AS status,
       CASE WHEN ok THEN json_extract_string(response, '$.createOrUpdateStudentFinalGradeResult.responseCode') END AS responsecode,
       CASE WHEN ok THEN json_extract_string(response, '$.SRSException.errorCode') END AS errorcode,
       CASE WHEN ok THEN trim(trim(json_extract_string(response, '$.SRSException.message'), '['), ']') END AS message,
       elapsed
FROM latest
