-- Activity grades with each state-1 completion of that activity (or none), dated by the
-- completion time when set, else the grade's time.
SELECT g.id AS gradeid, c.id AS completionid, i.courseid, g.userid, i.itemname,
       g.finalgrade AS item_grade, g.rawgrademax AS item_max, g.timemodified AS item_time,
       c.timecompleted AS completion_time,
       CASE WHEN c.timecompleted > 0 THEN c.timecompleted ELSE g.timemodified END AS evidence_epoch
FROM grade_grades g
JOIN grade_items i ON i.id = g.itemid AND i.itemtype = 'mod' AND i.coursemoduleid IS NOT NULL
LEFT JOIN completions c ON c.kind = 'module' AND c.completionstate = 1
                       AND c.coursemoduleid = i.coursemoduleid AND c.userid = g.userid
