-- Unposted rows by last reason and age bucket, against 2025-07-31 19:00:00 Chicago time.
WITH aged AS (
    SELECT reasonmodified AS reason, csobjectid, grade, timemodified,
           floor(epoch(TIMESTAMP '2025-07-31 19:00:00' - timemodified) / 86400) AS age_days
    FROM ledger WHERE poststatus = 0
)
SELECT reason,
       CASE WHEN timemodified IS NULL THEN 'unknown'
            WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
            WHEN age_days <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*) AS n_rows, count(csobjectid) AS with_section,
       count(*) FILTER (WHERE grade IN ('Withdrawal', 'No Show')) AS drops
FROM aged GROUP BY ALL
