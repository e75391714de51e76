-- The rows of each academic table.
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'classrooms', count(*) FROM classrooms
UNION ALL SELECT 'professors', count(*) FROM professors
UNION ALL SELECT 'students', count(*) FROM students
UNION ALL SELECT 'advisors', count(*) FROM advisors
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'course_offerings', count(*) FROM course_offerings
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
