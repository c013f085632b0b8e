-- Per scheduled run, what its log says it sent, held and opened.
SELECT r.run_id, r.program, r.started_at, r.finished_at,
       count(*) FILTER (outcome = 'request') AS sent,
       count(*) FILTER (outcome = 'held') AS held,
       count(*) FILTER (outcome = 'held' AND held_reason = 'no_letter') AS held_no_letter,
       count(*) FILTER (outcome = 'held' AND held_reason = 'unlisted') AS held_unlisted,
       count(*) FILTER (outcome = 'held' AND held_reason = 'no_exact_match') AS held_no_exact_match,
       count(*) FILTER (outcome = 'held' AND held_reason = 'key_not_roundtrip') AS held_key_not_roundtrip,
       count(DISTINCT coursenumber) FILTER (outcome = 'course_update') AS courses_opened
FROM sync_runs r LEFT JOIN sync_log l ON l.run_id = r.run_id
GROUP BY ALL
