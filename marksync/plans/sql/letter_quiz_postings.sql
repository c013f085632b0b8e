-- Letter-program postings evidenced by a non-negative final quiz grade (look-back 60 days
-- before 2025-08-01 00:00 UTC), dated by a finished attempt or else the quiz grade.
WITH
courses_in AS (
    SELECT id AS courseid, idnumber, category_name, contextid
    FROM courses
    WHERE category IN (1, 2) AND category_name IS NOT NULL
),
final_quiz AS (
    SELECT id AS itemid, courseid, iteminstance
    FROM grade_items
    WHERE itemtype = 'mod' AND itemmodule = 'quiz'
      AND (lower(rtrim(activityname)) IN ('final examination', 'final exam', 'final quiz',
                                          'final capstone', 'capstone', 'final project',
                                          'final examination verification')
           OR starts_with(lower(rtrim(activityname)), 'final exam part ')
           OR starts_with(lower(rtrim(activityname)), 'final exam v'))
),
quiz_grades AS (
    SELECT q.courseid, q.iteminstance, g.userid, g.finalgrade AS item_grade,
           g.timemodified AS item_time
    FROM grade_grades g JOIN final_quiz q ON g.itemid = q.itemid
    WHERE g.finalgrade IS NOT NULL AND g.finalgrade >= 0
),
evidence AS (
    SELECT qg.*, a.timemodified AS timefinish,
           coalesce(a.timemodified, qg.item_time) AS ev_time
    FROM quiz_grades qg
    LEFT JOIN attempts a ON a.instance = qg.iteminstance AND a.userid = qg.userid
                        AND a.modname = 'quiz' AND a.status = 'finished'
),
totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.rawgrademax AS total_max
    FROM grade_grades g JOIN grade_items i ON g.itemid = i.id
    WHERE i.itemtype = 'course' AND g.finalgrade IS NOT NULL AND g.finalgrade >= 0
),
scale AS (
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM courses_in c JOIN grade_letters l ON l.contextid = c.contextid
    UNION ALL
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM courses_in c JOIN grade_letters l ON l.contextid = 1
    WHERE NOT EXISTS (SELECT 1 FROM grade_letters o WHERE o.contextid = c.contextid)
),
candidates AS (
    SELECT c.courseid, c.idnumber, c.category_name, u.x_number, v.item_grade, v.ev_time,
           t.total, t.total_max
    FROM evidence v
    JOIN courses_in c ON c.courseid = v.courseid
    JOIN totals t ON t.courseid = v.courseid AND t.userid = v.userid
    JOIN learners u ON u.id = v.userid
    WHERE u.deleted = 0 AND u.x_number IS NOT NULL
      AND u.idnumber IS NOT NULL AND u.idnumber <> ''
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = v.courseid
                  AND e.userid = v.userid AND e.source = 'registrar')
      AND EXISTS (SELECT 1 FROM completions k WHERE k.courseid = v.courseid
                  AND k.userid = v.userid AND k.kind = 'course'
                  AND k.timecompleted IS NOT NULL)
      AND (coalesce(v.timefinish > 1754006400 - 60 * 86400, false)
           OR coalesce(v.item_time > 1754006400 - 60 * 86400, false))
),
shaped AS (
    SELECT
        idnumber || ' ' || x_number || ' ' || CAST(item_grade AS VARCHAR) AS uniqer,
        category_name AS name,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, 1, position('__' IN idnumber) - 1) ELSE idnumber END
            AS coursenumber,
        CASE WHEN position('__' IN idnumber) > 0
             THEN substr(idnumber, length(idnumber) - position('__' IN reverse(idnumber)) + 2)
             ELSE idnumber END AS sectionnumber,
        x_number,
        (SELECT s.letter FROM scale s
         WHERE s.courseid = candidates.courseid AND candidates.total_max > 0
           AND candidates.total * 100 >= s.lowerboundary * candidates.total_max
         ORDER BY s.lowerboundary DESC, s.letter DESC LIMIT 1) AS finallettergrade,
        strftime(timezone('America/Chicago', to_timestamp(ev_time)), '%d %b %Y') AS finaldate,
        ev_time, courseid
    FROM candidates
)
SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate
FROM shaped
QUALIFY row_number() OVER (
    PARTITION BY coursenumber, sectionnumber, x_number, finallettergrade
    ORDER BY ev_time DESC NULLS LAST, uniqer DESC NULLS LAST, courseid DESC) = 1
