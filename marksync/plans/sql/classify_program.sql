-- Program of each course by its own category: letter {1, 2} first, then pass {3, 4}.
SELECT id, category,
       CASE WHEN category IN (1, 2) THEN 'letter'
            WHEN category IN (3, 4) THEN 'pass' ELSE 'other' END AS program
FROM courses
