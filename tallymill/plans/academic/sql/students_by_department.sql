-- Each department's students, numbered by student number.
SELECT s.id AS student_id, student_no, s.name AS student_name, year_level, status, department_id,
       d.code AS department_code, d.name AS department_name,
       row_number() OVER (PARTITION BY d.id ORDER BY student_no NULLS LAST, s.id) AS position
FROM students s JOIN departments d ON d.id = s.department_id
