-- Pass-program final-item grades paired with the learner's course total; Pass when both
-- reach 70 percent of a positive maximum.
WITH finals AS (
    SELECT i.id AS itemid, i.courseid
    FROM grade_items i JOIN courses c ON c.id = i.courseid AND c.category IN (3, 4)
    WHERE i.itemtype = 'mod'
      AND (lower(rtrim(i.itemname)) IN ('final examination', 'final exam', 'final quiz',
                                        'final capstone', 'capstone', 'final project')
           OR starts_with(lower(rtrim(i.itemname)), 'final exam part '))
),
totals AS (
    SELECT g.id, i.courseid, g.userid, g.finalgrade, g.rawgrademax
    FROM grade_grades g JOIN grade_items i ON i.id = g.itemid
    WHERE i.itemtype = 'course'
)
SELECT g.id AS itemgradeid, t.id AS totalgradeid, f.courseid, g.userid,
       g.finalgrade AS item_grade, g.rawgrademax AS item_max, t.finalgrade AS total,
       t.rawgrademax AS total_max,
       CASE WHEN coalesce(g.rawgrademax > 0 AND g.finalgrade * 100 >= 70 * g.rawgrademax
                          AND t.rawgrademax > 0 AND t.finalgrade * 100 >= 70 * t.rawgrademax,
                          false)
            THEN 'Pass' ELSE 'Fail' END AS result
FROM grade_grades g
JOIN finals f ON f.itemid = g.itemid
JOIN totals t ON t.courseid = f.courseid AND t.userid = g.userid
