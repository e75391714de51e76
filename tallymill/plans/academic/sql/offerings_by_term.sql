-- Each term's catalogue.
SELECT o.id AS offering_id, academic_year, semester,
       row_number() OVER (
           PARTITION BY academic_year, semester
           ORDER BY course_code NULLS LAST, section_no NULLS LAST, o.id
       ) AS position,
       course_code, c.name AS course_name, credits, section_no, o.capacity, schedule_info,
       p.name AS professor_name, building, room_no
FROM course_offerings o
JOIN courses c ON c.id = o.course_id
LEFT JOIN professors p ON p.id = o.professor_id
LEFT JOIN classrooms r ON r.id = o.classroom_id
WHERE academic_year IS NOT NULL AND semester IS NOT NULL
