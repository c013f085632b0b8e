-- Which branches each platform account qualifies for.
SELECT id, x_number,
       x_number IS NOT NULL AS has_student,
       coalesce(deleted = 0, false) AS assignment_ok,
       coalesce(deleted = 0 AND idnumber IS NOT NULL AND idnumber <> '', false) AS quiz_ok,
       x_number IS NOT NULL AS pass_ok
FROM learners
