-- The course, professor and classroom that each sent offering names.
SELECT seq, if(c.n = 1, c.id, NULL) AS course_id, if(p.n = 1, p.id, NULL) AS professor_id,
       if(r.n = 1, r.id, NULL) AS classroom_id,
       CASE WHEN greatest(c.n, p.n, r.n) > 1 THEN 'ambiguous'
            WHEN c.n IS NULL OR p.n IS NULL THEN 'unmatched'
            ELSE 'resolved' END AS outcome
FROM academic_inserts
LEFT JOIN (SELECT course_code, min(id) AS id, count(*) AS n FROM courses GROUP BY ALL) c
    USING (course_code)
LEFT JOIN (SELECT professor_no, min(id) AS id, count(*) AS n FROM professors GROUP BY ALL) p
    USING (professor_no)
LEFT JOIN (SELECT building, room_no, min(id) AS id, count(*) AS n FROM classrooms GROUP BY ALL) r
    USING (building, room_no)
WHERE target = 'course_offerings'
