-- Pass-program postings (look-back 60 days before 2025-08-01 00:00 UTC): the final item and
-- the course total both reach 70 percent, compared as grade * 100 >= 70 * maximum.
WITH
courses_in AS (
    SELECT id AS courseid, idnumber
    FROM courses
    WHERE category IN (3, 4) AND fullname IS NOT NULL AND shortname IS NOT NULL
      AND NOT starts_with(lower(fullname), 'master ')
      AND NOT starts_with(lower(shortname), 'lccon.online')
      AND NOT starts_with(lower(shortname), 'lcres.online')
),
final_items AS (
    SELECT id AS itemid, courseid, coursemoduleid
    FROM grade_items
    WHERE itemtype = 'mod'
      AND (lower(rtrim(itemname)) IN ('final examination', 'final exam', 'final quiz',
                                      'final capstone', 'capstone', 'final project')
           OR starts_with(lower(rtrim(itemname)), 'final exam part '))
),
item_grades AS (
    SELECT f.courseid, f.coursemoduleid, g.userid, g.timemodified AS item_time
    FROM grade_grades g JOIN final_items f ON g.itemid = f.itemid
    WHERE g.finalgrade IS NOT NULL AND g.rawgrademax > 0
      AND g.finalgrade * 100 >= 70 * g.rawgrademax
),
evidence AS (
    SELECT ig.*, m.timecompleted AS completion_time,
           CASE WHEN m.timecompleted > 0 THEN m.timecompleted ELSE ig.item_time END AS ev_time
    FROM item_grades ig
    LEFT JOIN completions m ON m.kind = 'module' AND m.completionstate = 1
                           AND m.coursemoduleid = ig.coursemoduleid AND m.userid = ig.userid
),
totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.timemodified AS total_time
    FROM grade_grades g JOIN grade_items i ON g.itemid = i.id
    WHERE i.itemtype = 'course' AND g.finalgrade IS NOT NULL AND g.rawgrademax > 0
      AND g.finalgrade * 100 >= 70 * g.rawgrademax
),
candidates AS (
    SELECT c.courseid, c.idnumber, u.x_number, t.total, v.ev_time
    FROM evidence v
    JOIN courses_in c ON c.courseid = v.courseid
    JOIN totals t ON t.courseid = v.courseid AND t.userid = v.userid
    JOIN learners u ON u.id = v.userid
    WHERE u.x_number IS NOT NULL
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = v.courseid
                  AND e.userid = v.userid AND e.source = 'registrar')
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = v.courseid
                  AND e.userid = v.userid AND e.source = 'platform' AND e.method = 'sis')
      AND (coalesce(v.completion_time > 1754006400 - 60 * 86400, false)
           OR coalesce(v.item_time > 1754006400 - 60 * 86400, false)
           OR coalesce(t.total_time > 1754006400 - 60 * 86400, false))
),
shaped AS (
    SELECT
        idnumber || ' ' || x_number || ' ' || CAST(total AS VARCHAR) AS uniqer,
        CAST(NULL AS VARCHAR) AS name,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, 1, position('__' IN idnumber) - 1) ELSE idnumber END
            AS coursenumber,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, length(idnumber) - position('__' IN reverse(idnumber)) + 2)
             ELSE idnumber END AS sectionnumber,
        x_number,
        'Pass' AS finallettergrade,
        strftime(timezone('America/Chicago', to_timestamp(ev_time)), '%d %b %Y') AS finaldate,
        ev_time, courseid
    FROM candidates
)
SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate
FROM shaped
QUALIFY row_number() OVER (
    PARTITION BY coursenumber, sectionnumber, x_number
    ORDER BY ev_time DESC NULLS LAST, uniqer DESC NULLS LAST, courseid DESC) = 1
