-- The inserts with their defaults applied and their scores at two decimals.
SELECT * REPLACE (
    if(list_contains(omitted, 'status'), 'ENROLLED', status) AS status,
    if(list_contains(omitted, 'assigned_at'), received_at::DATE, assigned_at) AS assigned_at,
    if(list_contains(omitted, 'enrolled_at'), received_at::DATE, enrolled_at) AS enrolled_at,
    if(target = 'course_offerings' AND list_contains(omitted, 'section_no'), 1, section_no)
        AS section_no,
    if(target = 'course_offerings' AND list_contains(omitted, 'capacity'), 30, capacity)
        AS capacity,
    round(score, 2) AS score
)
FROM academic_inserts
