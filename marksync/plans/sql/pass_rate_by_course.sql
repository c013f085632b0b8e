-- Share of learners passing each pass-program course (as pass_fail.sql pairs them).
WITH finals AS (
    SELECT i.id AS itemid, i.courseid
    FROM grade_items i JOIN courses c ON c.id = i.courseid AND c.category IN (3, 4)
    WHERE i.itemtype = 'mod'
      AND (lower(rtrim(i.itemname)) IN ('final examination', 'final exam', 'final quiz',
                                        'final capstone', 'capstone', 'final project')
           OR starts_with(lower(rtrim(i.itemname)), 'final exam part '))
),
totals AS (
    SELECT i.courseid, g.userid, g.finalgrade, g.rawgrademax
    FROM grade_grades g JOIN grade_items i ON i.id = g.itemid
    WHERE i.itemtype = 'course'
),
pairs AS (
    SELECT f.courseid, g.userid,
           coalesce(g.rawgrademax > 0 AND g.finalgrade * 100 >= 70 * g.rawgrademax
                    AND t.rawgrademax > 0 AND t.finalgrade * 100 >= 70 * t.rawgrademax,
                    false) AS passed
    FROM grade_grades g
    JOIN finals f ON f.itemid = g.itemid
    JOIN totals t ON t.courseid = f.courseid AND t.userid = g.userid
)
SELECT courseid, count(DISTINCT userid) AS learners,
       count(DISTINCT CASE WHEN passed THEN userid END) AS passed,
       count(DISTINCT CASE WHEN passed THEN userid END) / count(DISTINCT userid) AS pass_rate
FROM pairs GROUP BY courseid
