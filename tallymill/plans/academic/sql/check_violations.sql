-- The values outside their range or list of allowed values.
SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'classrooms' AS table_name, 'capacity' AS column_name, capacity::VARCHAR AS value
    FROM classrooms WHERE capacity <= 0
    UNION ALL SELECT 'students', 'year_level', year_level::VARCHAR
    FROM students WHERE year_level NOT BETWEEN 1 AND 4
    UNION ALL SELECT 'students', 'status', status
    FROM students WHERE status NOT IN ('ENROLLED', 'LEAVE', 'GRADUATED')
    UNION ALL SELECT 'courses', 'credits', credits::VARCHAR
    FROM courses WHERE credits NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'course_offerings', 'academic_year', academic_year::VARCHAR
    FROM course_offerings WHERE academic_year < 2000
    UNION ALL SELECT 'course_offerings', 'semester', semester::VARCHAR
    FROM course_offerings WHERE semester NOT IN (1, 2)
    UNION ALL SELECT 'course_offerings', 'section_no', section_no::VARCHAR
    FROM course_offerings WHERE section_no <= 0
    UNION ALL SELECT 'course_offerings', 'capacity', capacity::VARCHAR
    FROM course_offerings WHERE capacity <= 0
    UNION ALL SELECT 'enrollments', 'status', status
    FROM enrollments WHERE status NOT IN ('ENROLLED', 'CANCELLED', 'COMPLETED')
    UNION ALL SELECT 'enrollments', 'score', score::VARCHAR
    FROM enrollments WHERE score NOT BETWEEN 0 AND 100
)
GROUP BY ALL
