-- The backlog run's rows in delivery order, in the list of all ids and in that of odd or even ones.
WITH rows AS (
    SELECT id, coursenumber, sectionnumber, x_number FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL AND contains(lower(reasonmodified), 'active')
),
lists AS (
    SELECT 'all' AS worklist, * FROM rows
    UNION ALL
    SELECT CASE WHEN id % 2 = 0 THEN 'even' ELSE 'odd' END, * FROM rows
)
SELECT worklist, row_number() OVER (PARTITION BY worklist
                                    ORDER BY coursenumber, sectionnumber, x_number, id) AS pos,
       id, coursenumber, sectionnumber, x_number
FROM lists
