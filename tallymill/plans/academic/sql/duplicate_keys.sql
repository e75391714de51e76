-- The values of unique keys that several rows hold.
WITH keyed (table_name, key_columns, key_values, whole_row) AS (
    SELECT 'departments', 'code', [code], to_json(t) FROM departments t
    UNION ALL SELECT 'departments', 'name', [name], to_json(t) FROM departments t
    UNION ALL
    SELECT 'classrooms', 'building,room_no', [building, room_no], to_json(t) FROM classrooms t
    UNION ALL SELECT 'professors', 'professor_no', [professor_no], to_json(t) FROM professors t
    UNION ALL SELECT 'professors', 'email', [email], to_json(t) FROM professors t
    UNION ALL SELECT 'students', 'student_no', [student_no], to_json(t) FROM students t
    UNION ALL SELECT 'students', 'email', [email], to_json(t) FROM students t
    UNION ALL SELECT 'advisors', 'student_id', [student_id]::VARCHAR[], to_json(t) FROM advisors t
    UNION ALL SELECT 'courses', 'course_code', [course_code], to_json(t) FROM courses t
    UNION ALL
    SELECT 'course_offerings', 'course_id,academic_year,semester,section_no',
           [course_id, academic_year, semester, section_no]::VARCHAR[], to_json(t)
    FROM course_offerings t
    UNION ALL
    SELECT 'enrollments', 'student_id,offering_id', [student_id, offering_id]::VARCHAR[], to_json(t)
    FROM enrollments t
)
SELECT table_name, key_columns, key_values, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE list_count(key_values) = len(key_values)
GROUP BY ALL
HAVING count(*) > 1
