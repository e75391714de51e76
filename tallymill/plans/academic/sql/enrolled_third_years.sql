-- The enrolled students of year level 3.
SELECT s.id AS student_id, student_no, s.name AS student_name, email, admission_date,
       d.name AS department_name
FROM students s LEFT JOIN departments d ON d.id = s.department_id
WHERE status = 'ENROLLED' AND year_level = 3
