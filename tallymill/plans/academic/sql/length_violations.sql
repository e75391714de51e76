-- Every text column against its length limit.
WITH limits (table_name, column_name, max_allowed) AS (
    VALUES
        ('departments', 'code', 10), ('departments', 'name', 100),
        ('departments', 'office_phone', 20),
        ('classrooms', 'building', 100), ('classrooms', 'room_no', 20),
        ('professors', 'professor_no', 20), ('professors', 'name', 100),
        ('professors', 'email', 200), ('professors', 'phone', 20),
        ('students', 'student_no', 20), ('students', 'name', 100), ('students', 'email', 200),
        ('students', 'phone', 20), ('students', 'status', 20),
        ('courses', 'course_code', 20), ('courses', 'name', 100), ('courses', 'description', 500),
        ('course_offerings', 'schedule_info', 100),
        ('enrollments', 'status', 20)
), texts AS (
    SELECT 'departments' AS table_name, code, name, office_phone FROM departments
    UNION ALL BY NAME SELECT 'classrooms' AS table_name, building, room_no FROM classrooms
    UNION ALL BY NAME
    SELECT 'professors' AS table_name, professor_no, name, email, phone FROM professors
    UNION ALL BY NAME
    SELECT 'students' AS table_name, student_no, name, email, phone, status FROM students
    UNION ALL BY NAME SELECT 'courses' AS table_name, course_code, name, description FROM courses
    UNION ALL BY NAME SELECT 'course_offerings' AS table_name, schedule_info FROM course_offerings
    UNION ALL BY NAME SELECT 'enrollments' AS table_name, status FROM enrollments
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name, max_allowed, max(length(cell))::INT AS longest,
       count(*) FILTER (length(cell) > max_allowed) AS too_long_rows
FROM limits LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
