-- Letter of every course total: the greatest boundary reached on the course's own scale,
-- or the site scale when the course has none; the greater letter on a shared boundary.
WITH totals AS (
    SELECT g.id AS gradeid, i.courseid, g.userid, g.finalgrade AS total,
           g.rawgrademax AS total_max
    FROM grade_grades g JOIN grade_items i ON i.id = g.itemid
    WHERE i.itemtype = 'course'
),
scale AS (
    SELECT c.id AS courseid, l.lowerboundary, l.letter
    FROM courses c JOIN grade_letters l ON l.contextid = c.contextid
    UNION ALL
    SELECT c.id, l.lowerboundary, l.letter
    FROM courses c JOIN grade_letters l ON l.contextid = 1
    WHERE NOT EXISTS (SELECT 1 FROM grade_letters o WHERE o.contextid = c.contextid)
)
SELECT t.gradeid, t.courseid, t.userid, t.total, t.total_max,
       (SELECT s.letter FROM scale s
        WHERE s.courseid = t.courseid AND t.total_max > 0
          AND t.total * 100 >= s.lowerboundary * t.total_max
        ORDER BY s.lowerboundary DESC, s.letter DESC LIMIT 1) AS letter
FROM totals t
