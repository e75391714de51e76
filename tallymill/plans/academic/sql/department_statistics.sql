-- Head counts, advisor coverage, enrollments and mean score per department.
WITH taken AS (
    SELECT s.department_id, e.status, e.score
    FROM (SELECT DISTINCT * FROM enrollments) e JOIN students s ON s.id = e.student_id
), unadvised AS (
    FROM students s ANTI JOIN advisors a ON a.student_id = s.id
), unenrolled AS (
    FROM students s ANTI JOIN enrollments e ON e.student_id = s.id
)
SELECT d.id AS department_id, code AS department_code,
       (SELECT count(*) FROM students t WHERE t.department_id = d.id) AS student_count,
       (SELECT count(*) FROM professors t WHERE t.department_id = d.id) AS professor_count,
       (SELECT count(*) FROM courses t WHERE t.department_id = d.id) AS course_count,
       (SELECT count(*) FROM students t WHERE t.department_id = d.id AND status = 'ENROLLED')
           AS enrolled_students,
       (SELECT count(*) FROM unadvised t WHERE t.department_id = d.id) AS students_without_advisor,
       (SELECT count(*) FROM unenrolled t WHERE t.department_id = d.id)
           AS students_without_enrollment,
       (SELECT count(*) FROM taken t WHERE t.department_id = d.id) AS enrollment_count,
       (
           SELECT avg(score) FROM taken t
           WHERE t.department_id = d.id AND status = 'COMPLETED' AND score BETWEEN 0 AND 100
       ) AS mean_score
FROM departments d
