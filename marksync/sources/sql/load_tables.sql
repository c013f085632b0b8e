-- Rows read, kept and quarantined per input table: a row is quarantined when a column the
-- table promises is NULL or a value is outside its domain.
SELECT 'courses' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND category IS NOT NULL
                            AND fullname IS NOT NULL
                            AND shortname IS NOT NULL
                            AND contextid IS NOT NULL
                            AND timemodified IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND category IS NOT NULL
                            AND fullname IS NOT NULL
                            AND shortname IS NOT NULL
                            AND contextid IS NOT NULL
                            AND timemodified IS NOT NULL) AS rows_quarantined
FROM courses
UNION ALL
SELECT 'grade_items' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND courseid IS NOT NULL
                            AND itemtype IS NOT NULL
                            AND grademax IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND courseid IS NOT NULL
                            AND itemtype IS NOT NULL
                            AND grademax IS NOT NULL) AS rows_quarantined
FROM grade_items
UNION ALL
SELECT 'learners' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND deleted IS NOT NULL
                            AND email IS NOT NULL
                            AND firstname IS NOT NULL
                            AND lastname IS NOT NULL
                            AND timecreated IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND deleted IS NOT NULL
                            AND email IS NOT NULL
                            AND firstname IS NOT NULL
                            AND lastname IS NOT NULL
                            AND timecreated IS NOT NULL) AS rows_quarantined
FROM learners
UNION ALL
SELECT 'enrolments' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND courseid IS NOT NULL
                            AND userid IS NOT NULL
                            AND source IS NOT NULL
                            AND status IS NOT NULL
                            AND timecreated IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND courseid IS NOT NULL
                            AND userid IS NOT NULL
                            AND source IS NOT NULL
                            AND status IS NOT NULL
                            AND timecreated IS NOT NULL) AS rows_quarantined
FROM enrolments
UNION ALL
SELECT 'attempts' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND modname IS NOT NULL
                            AND instance IS NOT NULL
                            AND userid IS NOT NULL
                            AND status IS NOT NULL
                            AND timemodified IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND modname IS NOT NULL
                            AND instance IS NOT NULL
                            AND userid IS NOT NULL
                            AND status IS NOT NULL
                            AND timemodified IS NOT NULL) AS rows_quarantined
FROM attempts
UNION ALL
SELECT 'grade_grades' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND itemid IS NOT NULL
                            AND userid IS NOT NULL
                            AND rawgrademax IS NOT NULL
                            AND coalesce(rawgrademax >= 0, false)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND itemid IS NOT NULL
                            AND userid IS NOT NULL
                            AND rawgrademax IS NOT NULL
                            AND coalesce(rawgrademax >= 0, false)) AS rows_quarantined
FROM grade_grades
UNION ALL
SELECT 'completions' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND kind IS NOT NULL
                            AND courseid IS NOT NULL
                            AND userid IS NOT NULL
                            AND coalesce(kind IN ('course', 'module'), false)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND kind IS NOT NULL
                            AND courseid IS NOT NULL
                            AND userid IS NOT NULL
                            AND coalesce(kind IN ('course', 'module'), false)) AS rows_quarantined
FROM completions
UNION ALL
SELECT 'grade_letters' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND contextid IS NOT NULL
                            AND lowerboundary IS NOT NULL
                            AND letter IS NOT NULL
                            AND coalesce(lowerboundary BETWEEN 0 AND 100, false)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND contextid IS NOT NULL
                            AND lowerboundary IS NOT NULL
                            AND letter IS NOT NULL
                            AND coalesce(lowerboundary BETWEEN 0 AND 100, false)) AS rows_quarantined
FROM grade_letters
UNION ALL
SELECT 'ledger' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL
                            AND x_number IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND sectionnumber IS NOT NULL
                            AND customsectionnumber IS NOT NULL
                            AND poststatus IS NOT NULL
                            AND undostatus IS NOT NULL
                            AND coalesce(poststatus IN (0, 1), false)
                            AND coalesce(undostatus IN (0, 1), false)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE id IS NOT NULL
                            AND x_number IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND sectionnumber IS NOT NULL
                            AND customsectionnumber IS NOT NULL
                            AND poststatus IS NOT NULL
                            AND undostatus IS NOT NULL
                            AND coalesce(poststatus IN (0, 1), false)
                            AND coalesce(undostatus IN (0, 1), false)) AS rows_quarantined
FROM ledger
UNION ALL
SELECT 'legacy_grades' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE email IS NOT NULL
                            AND firstname IS NOT NULL
                            AND lastname IS NOT NULL
                            AND legacy_id IS NOT NULL
                            AND department IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND version IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE email IS NOT NULL
                            AND firstname IS NOT NULL
                            AND lastname IS NOT NULL
                            AND legacy_id IS NOT NULL
                            AND department IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND version IS NOT NULL) AS rows_quarantined
FROM legacy_grades
UNION ALL
SELECT 'legacy_enrolments' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE email IS NOT NULL
                            AND x_number IS NOT NULL
                            AND coursename IS NOT NULL
                            AND customsectionnumber IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE email IS NOT NULL
                            AND x_number IS NOT NULL
                            AND coursename IS NOT NULL
                            AND customsectionnumber IS NOT NULL) AS rows_quarantined
FROM legacy_enrolments
UNION ALL
SELECT 'registrar_replies' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE reply_id IS NOT NULL
                            AND kind IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND received_at IS NOT NULL
                            AND round IS NOT NULL
                            AND seq IS NOT NULL
                            AND elapsed IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE reply_id IS NOT NULL
                            AND kind IS NOT NULL
                            AND coursenumber IS NOT NULL
                            AND received_at IS NOT NULL
                            AND round IS NOT NULL
                            AND seq IS NOT NULL
                            AND elapsed IS NOT NULL) AS rows_quarantined
FROM registrar_replies
