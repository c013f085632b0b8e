-- Sections of unposted rows without a section id, with their lowest-id row.
SELECT coursenumber, sectionnumber, min(id) AS first_id,
       first(x_number ORDER BY id) AS x_number, first(customsectionnumber ORDER BY id) AS customsectionnumber,
       count(*) AS pending_rows
FROM ledger WHERE poststatus = 0 AND csobjectid IS NULL
GROUP BY coursenumber, sectionnumber
