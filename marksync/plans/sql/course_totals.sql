-- Every grade on a course-total item, with the grade row's own maximum.
SELECT g.id AS gradeid, i.courseid, g.userid, g.finalgrade AS total,
       g.rawgrademax AS total_max, g.timemodified AS total_time
FROM grade_grades g JOIN grade_items i ON i.id = g.itemid
WHERE i.itemtype = 'course'
