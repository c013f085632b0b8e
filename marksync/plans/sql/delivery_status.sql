-- The last posting of each student and section, what the registrar's latest reply to it says, and
-- the last grade that it accepted.
WITH latest AS (
    SELECT entry_id, CASE WHEN json_valid(response)
                          THEN CASE WHEN json_type(response) = 'OBJECT' THEN response END END AS reply
    FROM sync_replies
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY reply_id DESC) = 1
),
judged AS (
    SELECT entry_id,
           coalesce(json_extract_string(reply, '$.createOrUpdateStudentFinalGradeResult.status') = 'OK', false) AS posted,
           coalesce(json_extract_string(reply, '$.SRSException.errorCode') IS NOT NULL
                    AND json_extract_string(reply, '$.SRSException.message')
                        = '[Student already has a final grade]', false) AS again,
           json_extract_string(reply, '$.SRSException.message') AS message
    FROM latest
),
postings AS (
    SELECT l.*, j.entry_id IS NOT NULL AS answered, coalesce(posted OR again, false) AS success,
           CASE WHEN posted THEN 'posted to registrar' WHEN again THEN 'posted to registrar again'
                ELSE coalesce(message, 'unreadable response') END AS said
    FROM sync_log l LEFT JOIN judged j ON j.entry_id = l.entry_id AND l.outcome = 'request'
    WHERE outcome IN ('request', 'held')
),
sums AS (
    SELECT x_number, coursenumber, sectionnumber, max(entry_id) AS entry_id,
           max(entry_id) FILTER (success AND finallettergrade IS NOT NULL) AS accepted_id,
           count(*) FILTER (outcome = 'request') AS requests,
           count(DISTINCT run_id) FILTER (outcome = 'held') AS held_runs
    FROM postings GROUP BY x_number, coursenumber, sectionnumber
)
SELECT s.x_number, s.coursenumber, s.sectionnumber, p.finallettergrade,
       CASE WHEN p.outcome = 'held' THEN 'held' WHEN NOT p.answered THEN 'unanswered'
            WHEN p.success THEN 'accepted' ELSE 'refused' END AS state,
       CASE WHEN p.outcome = 'held' THEN p.held_reason WHEN p.answered THEN p.said END AS reason,
       a.finallettergrade AS accepted_grade, s.requests, s.held_runs
FROM sums s JOIN postings p ON p.entry_id = s.entry_id LEFT JOIN postings a ON a.entry_id = s.accepted_id
