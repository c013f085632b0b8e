-- Course completion times as Chicago calendar dates.
SELECT id, timecompleted,
       strftime(timezone('America/Chicago', to_timestamp(timecompleted)), '%d %b %Y') AS finaldate
FROM completions WHERE kind = 'course' AND timecompleted IS NOT NULL
