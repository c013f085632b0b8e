-- Quiz grades with each finished attempt (or none), dated by the attempt or else the grade.
SELECT g.id AS gradeid, a.id AS attemptid, i.courseid, g.userid, i.activityname,
       g.finalgrade AS item_grade, g.timemodified AS item_time, a.timemodified AS timefinish,
       coalesce(a.timemodified, g.timemodified) AS evidence_epoch
FROM grade_grades g
JOIN grade_items i ON i.id = g.itemid AND i.itemtype = 'mod' AND i.itemmodule = 'quiz'
LEFT JOIN attempts a ON a.modname = 'quiz' AND a.status = 'finished'
                    AND a.instance = i.iteminstance AND a.userid = g.userid
