-- Each course's effective scale: its own letters if any row has its context, else the site
-- scale (context 1); bands sorted by boundary, then letter.
WITH own AS (
    SELECT c.id AS courseid,
           list(struct_pack(lowerboundary := l.lowerboundary, letter := l.letter)
                ORDER BY l.lowerboundary, l.letter) AS bands
    FROM courses c JOIN grade_letters l ON l.contextid = c.contextid
    GROUP BY c.id
),
site AS (
    SELECT list(struct_pack(lowerboundary := lowerboundary, letter := letter)
                ORDER BY lowerboundary, letter) AS bands,
           count(*) > 0 AS present
    FROM grade_letters WHERE contextid = 1
)
SELECT c.id AS courseid,
       CASE WHEN o.courseid IS NOT NULL THEN 'course' ELSE 'site' END AS source,
       coalesce(o.bands, s.bands, []) AS bands,
       s.present AS has_site_scale
FROM courses c LEFT JOIN own o ON o.courseid = c.id, site s
