-- Every id of every table that has one.
SELECT 'departments' AS parent_table, id FROM departments
UNION ALL SELECT 'classrooms', id FROM classrooms
UNION ALL SELECT 'professors', id FROM professors
UNION ALL SELECT 'students', id FROM students
UNION ALL SELECT 'courses', id FROM courses
UNION ALL SELECT 'course_offerings', id FROM course_offerings
