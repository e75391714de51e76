-- What a merge of all seven targets does to each table. A new row stands under the id 'new <seq>'.
-- uses: table_row_counts, filled_inserts, sole_departments, student_outcomes
WITH sound_professors AS (
    SELECT seq, professor_no, email
    FROM filled_inserts JOIN sole_departments USING (department_code)
    WHERE target = 'professors' AND length(professor_no) <= 20 AND length(name) <= 100
        AND length(email) <= 200 AND coalesce(length(phone), 0) <= 20 AND hire_date IS NOT NULL
), first_professors AS (
    FROM sound_professors ANTI JOIN professors USING (professor_no)
    QUALIFY seq = min(seq) OVER (PARTITION BY professor_no)
), new_professors AS (
    FROM first_professors ANTI JOIN professors USING (email)
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
), sound_courses AS (
    SELECT seq, course_code FROM filled_inserts JOIN sole_departments USING (department_code)
    WHERE target = 'courses' AND length(course_code) <= 20 AND length(name) <= 100
        AND credits BETWEEN 1 AND 6 AND coalesce(length(description), 0) <= 500
), new_courses AS (
    SELECT min(seq) AS seq, course_code
    FROM sound_courses ANTI JOIN courses USING (course_code) GROUP BY ALL
), sound_classrooms AS (
    SELECT building, room_no FROM filled_inserts
    WHERE target = 'classrooms' AND length(building) <= 100 AND length(room_no) <= 20
        AND capacity > 0
), new_classrooms AS (
    FROM sound_classrooms EXCEPT SELECT building, room_no FROM classrooms
), student_ids AS (
    SELECT student_no, id::VARCHAR AS student_id FROM students
    QUALIFY count(*) OVER (PARTITION BY student_no) = 1
    UNION ALL SELECT student_no, 'new ' || seq FROM student_outcomes WHERE outcome = 'inserted'
), known_professors AS (
    SELECT professor_no FROM professors GROUP BY ALL HAVING count(*) = 1
    UNION ALL SELECT professor_no FROM new_professors
), course_ids AS (
    SELECT course_code, id::VARCHAR AS course_id FROM courses
    QUALIFY count(*) OVER (PARTITION BY course_code) = 1
    UNION ALL SELECT course_code, 'new ' || seq FROM new_courses
), sound_advisors AS (
    SELECT student_id
    FROM filled_inserts JOIN student_ids USING (student_no)
    JOIN known_professors USING (professor_no)
    WHERE target = 'advisors' AND assigned_at IS NOT NULL
), new_advisors AS (
    FROM sound_advisors EXCEPT SELECT student_id::VARCHAR FROM advisors
), old_offerings AS (
    SELECT course_id::VARCHAR AS course_id, academic_year, semester, section_no,
           id::VARCHAR AS offering_id
    FROM course_offerings
), sound_offerings AS (
    SELECT seq, course_id, academic_year, semester, section_no
    FROM filled_inserts JOIN course_ids USING (course_code)
    JOIN known_professors USING (professor_no)
    ANTI JOIN (SELECT building, room_no FROM classrooms GROUP BY ALL HAVING count(*) > 1)
        USING (building, room_no)
    WHERE target = 'course_offerings' AND academic_year >= 2000 AND semester IN (1, 2)
        AND section_no > 0 AND capacity > 0 AND coalesce(length(schedule_info), 0) <= 100
), new_offerings AS (
    SELECT course_id, academic_year, semester, section_no, 'new ' || min(seq) AS offering_id
    FROM sound_offerings
    ANTI JOIN old_offerings USING (course_id, academic_year, semester, section_no)
    GROUP BY ALL
), offering_ids AS (
    FROM old_offerings
    QUALIFY count(*) OVER (PARTITION BY course_id, academic_year, semester, section_no) = 1
    UNION ALL FROM new_offerings
), sound_enrollments AS (
    SELECT student_id, offering_id
    FROM filled_inserts JOIN student_ids USING (student_no) JOIN course_ids USING (course_code)
    JOIN offering_ids USING (course_id, academic_year, semester, section_no)
    WHERE target = 'enrollments' AND enrolled_at IS NOT NULL
        AND status IN ('ENROLLED', 'CANCELLED', 'COMPLETED')
        AND coalesce(score, 0) BETWEEN 0 AND 100
), new_pairs AS (
    FROM sound_enrollments EXCEPT SELECT student_id::VARCHAR, offering_id::VARCHAR FROM enrollments
), counts (table_name, inserted, forgiven) AS (
    SELECT 'students', count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'skipped')
    FROM student_outcomes
    UNION ALL SELECT 'professors', (SELECT count(*) FROM new_professors),
                     (SELECT count(*) FROM sound_professors) - count(*) FROM first_professors
    UNION ALL SELECT 'courses', count(*), (SELECT count(*) FROM sound_courses) - count(*)
    FROM new_courses
    UNION ALL SELECT 'classrooms', count(*), (SELECT count(*) FROM sound_classrooms) - count(*)
    FROM new_classrooms
    UNION ALL SELECT 'advisors', count(*), (SELECT count(*) FROM sound_advisors) - count(*)
    FROM new_advisors
    UNION ALL SELECT 'course_offerings', count(*), (SELECT count(*) FROM sound_offerings) - count(*)
    FROM new_offerings
    UNION ALL SELECT 'enrollments', count(*), (SELECT count(*) FROM sound_enrollments) - count(*)
    FROM new_pairs
), sent AS (
    SELECT target AS table_name, count(*) AS sent_rows FROM academic_inserts GROUP BY ALL
)
SELECT table_name, row_count AS rows_before, coalesce(c.inserted, 0) AS inserted,
       coalesce(forgiven, 0) AS skipped, coalesce(sent_rows - c.inserted - forgiven, 0) AS rejected,
       row_count + coalesce(c.inserted, 0) AS rows_after
FROM table_row_counts LEFT JOIN counts c USING (table_name) LEFT JOIN sent USING (table_name)
