-- The nulls in every required column.
-- uses: table_row_counts
WITH filled AS (
    SELECT 'departments' AS table_name, count(COLUMNS(* EXCLUDE (office_phone))) FROM departments
    UNION ALL BY NAME
    SELECT 'classrooms' AS table_name, count(COLUMNS(*)) FROM classrooms
    UNION ALL BY NAME
    SELECT 'professors' AS table_name, count(COLUMNS(* EXCLUDE (phone))) FROM professors
    UNION ALL BY NAME
    SELECT 'students' AS table_name, count(COLUMNS(* EXCLUDE (phone, birth_date))) FROM students
    UNION ALL BY NAME
    SELECT 'advisors' AS table_name, count(COLUMNS(*)) FROM advisors
    UNION ALL BY NAME
    SELECT 'courses' AS table_name, count(COLUMNS(* EXCLUDE (description))) FROM courses
    UNION ALL BY NAME
    SELECT 'course_offerings' AS table_name, count(COLUMNS(* EXCLUDE (classroom_id, schedule_info)))
    FROM course_offerings
    UNION ALL BY NAME
    SELECT 'enrollments' AS table_name, count(COLUMNS(* EXCLUDE (score))) FROM enrollments
)
SELECT table_name, column_name, row_count AS total_rows, row_count - filled_rows AS null_rows,
       row_count = filled_rows AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled_rows)
JOIN table_row_counts USING (table_name)
