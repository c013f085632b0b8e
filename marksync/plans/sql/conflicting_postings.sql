-- Learners with more than one letter posting (60-day look-back) in one section, with their
-- distinct letters and record keys.
WITH a_courses_in AS (
    SELECT id AS courseid, idnumber, category_name, contextid
    FROM courses
    WHERE category IN (1, 2) AND category_name IS NOT NULL
),
a_final_assign AS (
    SELECT courseid, iteminstance
    FROM grade_items
    WHERE itemtype = 'mod' AND itemmodule = 'assign'
      AND (lower(rtrim(activityname)) IN ('final examination', 'final exam', 'final quiz',
                                          'final capstone', 'capstone', 'final project',
                                          'final examination verification')
           OR starts_with(lower(rtrim(activityname)), 'final exam part ')
           OR starts_with(lower(rtrim(activityname)), 'final exam v'))
),
a_submitted AS (
    SELECT f.courseid, a.userid, a.timemodified AS sub_time
    FROM attempts a JOIN a_final_assign f ON a.instance = f.iteminstance
    WHERE a.modname = 'assign' AND a.status = 'submitted' AND a.latest = 1
),
a_totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.rawgrademax AS total_max,
           g.timemodified AS total_time
    FROM grade_grades g JOIN grade_items i ON g.itemid = i.id
    WHERE i.itemtype = 'course' AND g.finalgrade IS NOT NULL AND g.finalgrade >= 0
),
a_scale AS (
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM a_courses_in c JOIN grade_letters l ON l.contextid = c.contextid
    UNION ALL
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM a_courses_in c JOIN grade_letters l ON l.contextid = 1
    WHERE NOT EXISTS (SELECT 1 FROM grade_letters o WHERE o.contextid = c.contextid)
),
a_candidates AS (
    SELECT c.courseid, c.idnumber, c.category_name, u.x_number, s.sub_time, t.total,
           t.total_max
    FROM a_submitted s
    JOIN a_courses_in c ON c.courseid = s.courseid
    JOIN a_totals t ON t.courseid = s.courseid AND t.userid = s.userid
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
a_shaped AS (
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
        (SELECT s.letter FROM a_scale s
         WHERE s.courseid = a_candidates.courseid AND a_candidates.total_max > 0
           AND a_candidates.total * 100 >= s.lowerboundary * a_candidates.total_max
         ORDER BY s.lowerboundary DESC, s.letter DESC LIMIT 1) AS finallettergrade,
        strftime(timezone('America/Chicago', to_timestamp(sub_time)), '%d %b %Y') AS finaldate,
        sub_time, courseid
    FROM a_candidates
),
a_rows AS (
    SELECT *, 0 AS branch, sub_time AS ev FROM a_shaped
    QUALIFY row_number() OVER (
        PARTITION BY coursenumber, sectionnumber, x_number, finallettergrade
        ORDER BY sub_time DESC, uniqer DESC NULLS LAST, courseid DESC) = 1
),
q_courses_in AS (
    SELECT id AS courseid, idnumber, category_name, contextid
    FROM courses
    WHERE category IN (1, 2) AND category_name IS NOT NULL
),
q_final_quiz AS (
    SELECT id AS itemid, courseid, iteminstance
    FROM grade_items
    WHERE itemtype = 'mod' AND itemmodule = 'quiz'
      AND (lower(rtrim(activityname)) IN ('final examination', 'final exam', 'final quiz',
                                          'final capstone', 'capstone', 'final project',
                                          'final examination verification')
           OR starts_with(lower(rtrim(activityname)), 'final exam part ')
           OR starts_with(lower(rtrim(activityname)), 'final exam v'))
),
q_quiz_grades AS (
    SELECT q.courseid, q.iteminstance, g.userid, g.finalgrade AS item_grade,
           g.timemodified AS item_time
    FROM grade_grades g JOIN q_final_quiz q ON g.itemid = q.itemid
    WHERE g.finalgrade IS NOT NULL AND g.finalgrade >= 0
),
q_evidence AS (
    SELECT qg.*, a.timemodified AS timefinish,
           coalesce(a.timemodified, qg.item_time) AS ev_time
    FROM q_quiz_grades qg
    LEFT JOIN attempts a ON a.instance = qg.iteminstance AND a.userid = qg.userid
                        AND a.modname = 'quiz' AND a.status = 'finished'
),
q_totals AS (
    SELECT i.courseid, g.userid, g.finalgrade AS total, g.rawgrademax AS total_max
    FROM grade_grades g JOIN grade_items i ON g.itemid = i.id
    WHERE i.itemtype = 'course' AND g.finalgrade IS NOT NULL AND g.finalgrade >= 0
),
q_scale AS (
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM q_courses_in c JOIN grade_letters l ON l.contextid = c.contextid
    UNION ALL
    SELECT c.courseid, l.lowerboundary, l.letter
    FROM q_courses_in c JOIN grade_letters l ON l.contextid = 1
    WHERE NOT EXISTS (SELECT 1 FROM grade_letters o WHERE o.contextid = c.contextid)
),
q_candidates AS (
    SELECT c.courseid, c.idnumber, c.category_name, u.x_number, v.item_grade, v.ev_time,
           t.total, t.total_max
    FROM q_evidence v
    JOIN q_courses_in c ON c.courseid = v.courseid
    JOIN q_totals t ON t.courseid = v.courseid AND t.userid = v.userid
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
q_shaped AS (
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
        (SELECT s.letter FROM q_scale s
         WHERE s.courseid = q_candidates.courseid AND q_candidates.total_max > 0
           AND q_candidates.total * 100 >= s.lowerboundary * q_candidates.total_max
         ORDER BY s.lowerboundary DESC, s.letter DESC LIMIT 1) AS finallettergrade,
        strftime(timezone('America/Chicago', to_timestamp(ev_time)), '%d %b %Y') AS finaldate,
        ev_time, courseid
    FROM q_candidates
),
q_rows AS (
    SELECT *, 1 AS branch, ev_time AS ev FROM q_shaped
    QUALIFY row_number() OVER (
        PARTITION BY coursenumber, sectionnumber, x_number, finallettergrade
        ORDER BY ev_time DESC NULLS LAST, uniqer DESC NULLS LAST, courseid DESC) = 1
),
both_branches AS (
    SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate,
           branch, ev, courseid FROM a_rows
    UNION ALL
    SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate,
           branch, ev, courseid FROM q_rows
),
letter_rows AS (
    SELECT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate
    FROM both_branches
    WHERE uniqer IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uniqer
        ORDER BY branch DESC, ev DESC NULLS LAST, finallettergrade DESC NULLS LAST,
                 finaldate DESC NULLS LAST, courseid DESC) = 1
    UNION ALL
    SELECT DISTINCT uniqer, name, coursenumber, sectionnumber, x_number, finallettergrade, finaldate
    FROM both_branches
    WHERE uniqer IS NULL
)
SELECT coursenumber, sectionnumber, x_number, count(*) AS postings,
       coalesce(list_sort(list(DISTINCT finallettergrade) FILTER (WHERE finallettergrade IS NOT NULL)), CAST([] AS VARCHAR[])) AS letters,
       coalesce(list_sort(list(DISTINCT uniqer) FILTER (WHERE uniqer IS NOT NULL)), CAST([] AS VARCHAR[])) AS record_keys,
       count(DISTINCT finallettergrade) > 1 AS letters_differ
FROM letter_rows GROUP BY coursenumber, sectionnumber, x_number HAVING count(*) > 1
