-- Latest submitted assignment attempts placed in the course of their assignment item.
SELECT a.id AS attemptid, i.courseid, a.userid, i.activityname, a.timemodified AS evidence_epoch
FROM attempts a
JOIN grade_items i ON i.itemtype = 'mod' AND i.itemmodule = 'assign' AND i.iteminstance = a.instance
WHERE a.modname = 'assign' AND a.status = 'submitted' AND a.latest = 1
