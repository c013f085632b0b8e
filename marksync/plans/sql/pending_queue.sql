-- Unposted rows with a section id, and the run whose reason filter accepts them.
SELECT id, reasonmodified,
       coalesce(contains(lower(reasonmodified), 'active'), false) AS backlog_ok,
       coalesce(reasonmodified IS NOT NULL
                AND NOT contains(lower(reasonmodified), 'not enrolled'), false) AS legacy_ok,
       CASE WHEN id % 2 = 1 OR id % 2 = -1 THEN 'odd' ELSE 'even' END AS shard
FROM ledger WHERE poststatus = 0 AND csobjectid IS NOT NULL
