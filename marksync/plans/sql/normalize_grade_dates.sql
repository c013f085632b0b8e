-- Free-text ledger grade dates read by the first format that parses the whole value.
SELECT id, gradedate,
       strftime(coalesce(
           try_strptime(gradedate, '%Y-%m-%d'),
           try_strptime(gradedate, '%Y-%m-%d %H:%M:%S'),
           try_strptime(gradedate, '%m/%d/%Y'),
           try_strptime(gradedate, '%d %b %Y')), '%d %b %Y') AS finaldate
FROM ledger
