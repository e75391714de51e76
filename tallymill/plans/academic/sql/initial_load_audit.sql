-- How each extract divides into repeated, rejected and loaded rows.
-- uses: table_row_counts
WITH good_departments AS (
    SELECT id FROM departments
    QUALIFY id = min(id) OVER (PARTITION BY code) AND id = min(id) OVER (PARTITION BY name)
        AND length(code) <= 10 AND length(name) <= 100 AND coalesce(length(office_phone), 0) <= 20
), good_classrooms AS (
    SELECT id FROM classrooms
    QUALIFY id = min(id) OVER (PARTITION BY building, room_no)
        AND length(building) <= 100 AND length(room_no) <= 20 AND capacity > 0
), good_professors AS (
    SELECT id FROM professors
    QUALIFY id = min(id) OVER (PARTITION BY professor_no) AND id = min(id) OVER (PARTITION BY email)
        AND length(professor_no) <= 20 AND length(name) <= 100 AND length(email) <= 200
        AND coalesce(length(phone), 0) <= 20 AND hire_date IS NOT NULL
        AND department_id IN (FROM good_departments)
), good_students AS (
    SELECT id FROM students
    QUALIFY id = min(id) OVER (PARTITION BY student_no) AND id = min(id) OVER (PARTITION BY email)
        AND length(student_no) <= 20 AND length(name) <= 100 AND length(email) <= 200
        AND coalesce(length(phone), 0) <= 20 AND year_level BETWEEN 1 AND 4
        AND status IN ('ENROLLED', 'LEAVE', 'GRADUATED')
        AND admission_date IS NOT NULL AND created_at IS NOT NULL
        AND department_id IN (FROM good_departments)
), good_courses AS (
    SELECT id FROM courses
    QUALIFY id = min(id) OVER (PARTITION BY course_code)
        AND length(course_code) <= 20 AND length(name) <= 100 AND credits BETWEEN 1 AND 6
        AND coalesce(length(description), 0) <= 500 AND department_id IN (FROM good_departments)
), good_offerings AS (
    SELECT id FROM course_offerings
    QUALIFY id = min(id) OVER (PARTITION BY course_id, academic_year, semester, section_no)
        AND academic_year >= 2000 AND semester IN (1, 2) AND section_no > 0 AND capacity > 0
        AND coalesce(length(schedule_info), 0) <= 100
        AND course_id IN (FROM good_courses) AND professor_id IN (FROM good_professors)
        AND (classroom_id IS NULL OR classroom_id IN (FROM good_classrooms))
), distinct_advisors AS (
    SELECT DISTINCT * FROM advisors
), good_advisors AS (
    FROM distinct_advisors
    QUALIFY count(*) OVER (PARTITION BY student_id) = 1 AND assigned_at IS NOT NULL
        AND student_id IN (FROM good_students) AND professor_id IN (FROM good_professors)
), distinct_enrollments AS (
    SELECT DISTINCT * FROM enrollments
), good_enrollments AS (
    FROM distinct_enrollments
    QUALIFY count(*) OVER (PARTITION BY student_id, offering_id) = 1 AND enrolled_at IS NOT NULL
        AND status IN ('ENROLLED', 'CANCELLED', 'COMPLETED')
        AND coalesce(score, 0) BETWEEN 0 AND 100
        AND student_id IN (FROM good_students) AND offering_id IN (FROM good_offerings)
), counts (table_name, distinct_rows, loaded_rows) AS (
    SELECT 'departments', NULL, count(*) FROM good_departments
    UNION ALL SELECT 'classrooms', NULL, count(*) FROM good_classrooms
    UNION ALL SELECT 'professors', NULL, count(*) FROM good_professors
    UNION ALL SELECT 'students', NULL, count(*) FROM good_students
    UNION ALL SELECT 'courses', NULL, count(*) FROM good_courses
    UNION ALL SELECT 'course_offerings', NULL, count(*) FROM good_offerings
    UNION ALL
    SELECT 'advisors', (SELECT count(*) FROM distinct_advisors), count(*) FROM good_advisors
    UNION ALL
    SELECT 'enrollments', (SELECT count(*) FROM distinct_enrollments), count(*)
    FROM good_enrollments
)
SELECT table_name, row_count AS input_rows,
       row_count - coalesce(distinct_rows, row_count) AS repeated_rows,
       coalesce(distinct_rows, row_count) - loaded_rows AS rejected_rows, loaded_rows
FROM counts JOIN table_row_counts USING (table_name)
