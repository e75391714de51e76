-- One row per student and distinct enrollment, numbered in term order.
SELECT student_id, academic_year, semester, course_code, offering_id, enrolled_at, status, score,
       row_number() OVER (
           PARTITION BY student_id
           ORDER BY academic_year NULLS FIRST, semester NULLS FIRST, course_code NULLS FIRST,
                    offering_id, enrolled_at NULLS FIRST, status NULLS FIRST, score NULLS FIRST
       ) AS position,
       count(*) OVER (PARTITION BY student_id) AS enrollment_count
FROM (SELECT DISTINCT * FROM enrollments) e
JOIN course_offerings o ON o.id = e.offering_id
JOIN courses c ON c.id = o.course_id
WHERE student_id IN (SELECT id FROM students)
