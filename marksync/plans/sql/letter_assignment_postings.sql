-- Letter-program postings evidenced by a latest submitted final assignment (look-back 60 days
-- before 2025-08-01 00:00 UTC). The letter is found with a correlated lookup over the course's
-- effective scale rather than band arrays.
WITH
courses_in AS (
    SELECT id AS courseid, idnumber, category_name, contextid
    FROM courses
    WHERE category IN (1, 2) AND category_name IS NOT NULL
),
final_assign AS (
    SELECT courseid, iteminstance
    FROM grade_items
    WHERE itemtype = 'mod' AND itemmodule = 'assign'
      AND (lower(rtrim(activityname)) IN ('final examination', 'final exam', 'final quiz',
                                          'final capstone', 'capstone', 'final project',
                                          'final examination verification')
           OR starts_with(lower(rtrim(activityname)), 'final exam part ')
           OR starts_with(lower(rtrim(activityname)), 'final exam v'))
),
submitted AS (
    SELECT f.courseid, a.userid, a.timemodified AS sub_time
    FROM attempts a JOIN final_assign f ON a.instance = f.iteminstance
    WHERE a.modname = 'assign' AND a.status = 'submitted' AND a.latest = 1
),
totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.rawgrademax AS total_max,
           g.timemodified AS total_time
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
    SELECT c.courseid, c.idnumber, c.category_name, u.x_number, s.sub_time, t.total,
           t.total_max
    FROM submitted s
    JOIN courses_in c ON c.courseid = s.courseid
    JOIN totals t ON t.courseid = s.courseid AND t.userid = s.userid
    JOIN learners u ON u.id = s.userid
    WHERE u.deleted = 0 AND u.x_number IS NOT NULL
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = s.courseid
                  AND e.userid = s.userid AND e.source = 'registrar')
      AND EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = s.courseid
                  AND e.userid = s.userid AND e.source = 'platform' AND e.method = 'sis')
      AND EXISTS (SELECT 1 FROM completions k WHERE k.courseid = s.courseid
                  AND k.userid = s.userid AND k.kind = 'course'
                  AND k.timecompleted IS NOT NULL AND k.reaggregate = 0)
      AND (s.sub_time > 1754006400 - 60 * 86400
           OR coalesce(t.total_time > 1754006400 - 60 * 86400, false))
      AND EXISTS (SELECT 1 FROM grade_letters l WHERE l.contextid = 1)
),
shaped AS (
    SELECT
        idnumber || ' ' || x_number || ' ' || CAST(total AS VARCHAR) AS uniqer,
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
        strftime(timezone('America/Chicago', to_timestamp(sub_time)), '%d %b %Y') AS finaldate,
        sub_time, courseid
    FROM candidates
)
SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate
FROM shaped
QUALIFY row_number() OVER (
    PARTITION BY coursenumber, sectionnumber, x_number, finallettergrade
    ORDER BY sub_time DESC, uniqer DESC NULLS LAST, courseid DESC) = 1
