-- The ids that foreign keys name but parent tables lack.
-- uses: parent_ids
WITH links (table_name, column_name, id, parent_table) AS (
    SELECT 'students', 'department_id', department_id, 'departments' FROM students
    UNION ALL SELECT 'professors', 'department_id', department_id, 'departments' FROM professors
    UNION ALL SELECT 'courses', 'department_id', department_id, 'departments' FROM courses
    UNION ALL SELECT 'advisors', 'student_id', student_id, 'students' FROM advisors
    UNION ALL SELECT 'advisors', 'professor_id', professor_id, 'professors' FROM advisors
    UNION ALL SELECT 'course_offerings', 'course_id', course_id, 'courses' FROM course_offerings
    UNION ALL
    SELECT 'course_offerings', 'professor_id', professor_id, 'professors' FROM course_offerings
    UNION ALL
    SELECT 'course_offerings', 'classroom_id', classroom_id, 'classrooms' FROM course_offerings
    UNION ALL SELECT 'enrollments', 'student_id', student_id, 'students' FROM enrollments
    UNION ALL SELECT 'enrollments', 'offering_id', offering_id, 'course_offerings' FROM enrollments
)
SELECT table_name, column_name, id AS missing_id, parent_table, count(*) AS row_count
FROM links ANTI JOIN parent_ids USING (parent_table, id)
WHERE id IS NOT NULL
GROUP BY ALL
