-- Each enrollment with its student, offering, course, professor and classroom.
SELECT e.*, student_no, s.name AS student_name, academic_year, semester, section_no, course_code,
       c.name AS course_name, credits, p.name AS professor_name, building, room_no
FROM enrollments e
JOIN students s ON s.id = e.student_id
JOIN course_offerings o ON o.id = e.offering_id
JOIN courses c ON c.id = o.course_id
JOIN professors p ON p.id = o.professor_id
LEFT JOIN classrooms r ON r.id = o.classroom_id
