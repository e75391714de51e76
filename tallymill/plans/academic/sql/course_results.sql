-- The distinct completed enrollments with a valid score, and their course.
-- uses: graded_enrollments
SELECT student_id, score, grade, course_id, course_code, credits
FROM (SELECT DISTINCT * FROM graded_enrollments) e
JOIN course_offerings o ON o.id = e.offering_id
JOIN courses c ON c.id = o.course_id
WHERE status = 'COMPLETED' AND grade IS NOT NULL
