-- Where each insert takes a default, gives a value or gives an explicit null.
WITH cells (seq, target, omitted, column_name, sent, fallback) AS (
    SELECT seq, target, omitted, 'status', status, 'ENROLLED'
    FROM academic_inserts WHERE target IN ('students', 'enrollments')
    UNION ALL
    SELECT seq, target, omitted, 'assigned_at', assigned_at::VARCHAR, received_at::DATE::VARCHAR
    FROM academic_inserts WHERE target = 'advisors'
    UNION ALL SELECT seq, target, omitted, 'section_no', section_no::VARCHAR, '1'
    FROM academic_inserts WHERE target = 'course_offerings'
    UNION ALL SELECT seq, target, omitted, 'capacity', capacity::VARCHAR, '30'
    FROM academic_inserts WHERE target = 'course_offerings'
    UNION ALL
    SELECT seq, target, omitted, 'enrolled_at', enrolled_at::VARCHAR, received_at::DATE::VARCHAR
    FROM academic_inserts WHERE target = 'enrollments'
)
SELECT seq, target, column_name,
       CASE WHEN list_contains(omitted, column_name) THEN 'default'
            WHEN sent IS NULL THEN 'explicit_null'
            ELSE 'given' END AS origin,
       if(list_contains(omitted, column_name), fallback, sent) AS value
FROM cells
