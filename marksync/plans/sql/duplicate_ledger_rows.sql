-- Learners with two or more ledger rows for one section.
SELECT x_number, coursenumber, sectionnumber,
       list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT grade) FILTER (WHERE grade IS NOT NULL)) AS grades,
       count(*) FILTER (WHERE poststatus = 1) AS posted,
       count(DISTINCT grade) > 1 AS conflicting
FROM ledger GROUP BY x_number, coursenumber, sectionnumber HAVING count(*) >= 2
