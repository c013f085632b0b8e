-- The XML drop body of every pending withdrawal or no-show with a section id; children in
-- the registrar's order, '&' and '<' escaped in text.
WITH rows AS (
    SELECT *, strftime(coalesce(
            try_strptime(gradedate, '%Y-%m-%d'),
            try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
            try_strptime(gradedate, '%m/%d/%Y'),
            try_strptime(gradedate, '%d %b %Y')), '%d %b %Y') AS finaldate
    FROM ledger
    WHERE poststatus = 0 AND csobjectid IS NOT NULL AND grade IN ('Withdrawal', 'No Show')
)
SELECT id, '<dropStudentFromSectionRequestDetail>' ||
           '<attributeValue>' || replace(replace(coalesce(x_number, ''), '&', '&amp;'), '<', '&lt;') || '</attributeValue>' ||
           '<courseNumber>' || replace(replace(coalesce(coursenumber, ''), '&', '&amp;'), '<', '&lt;') || '</courseNumber>' ||
           '<dropReason>' || replace(replace(coalesce(grade, ''), '&', '&amp;'), '<', '&lt;') || '</dropReason>' ||
           '<refundMode>' || replace(replace(coalesce('None', ''), '&', '&amp;'), '<', '&lt;') || '</refundMode>' ||
           '<dropDate>' || replace(replace(coalesce(finaldate, ''), '&', '&amp;'), '<', '&lt;') || '</dropDate>' ||
           '<matchOn>' || replace(replace(coalesce('studentNumber', ''), '&', '&amp;'), '<', '&lt;') || '</matchOn>' ||
           '<sectionNumber>' || replace(replace(coalesce(sectionnumber, ''), '&', '&amp;'), '<', '&lt;') || '</sectionNumber>' ||
           '</dropStudentFromSectionRequestDetail>' AS body
FROM rows
