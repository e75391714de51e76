-- Each offering's enrollments by status, against its capacity.
WITH totals AS (
    SELECT o.id AS offering_id, academic_year, semester, capacity,
           count(*) FILTER (status = 'ENROLLED') AS enrolled,
           count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status = 'CANCELLED') AS cancelled,
           count(e.offering_id) FILTER (
               status IS NULL OR status NOT IN ('ENROLLED', 'COMPLETED', 'CANCELLED')
           ) AS other_status
    FROM course_offerings o LEFT JOIN (SELECT DISTINCT * FROM enrollments) e ON e.offering_id = o.id
    GROUP BY o.id, academic_year, semester, capacity
)
SELECT *, if(capacity > 0, (enrolled + completed) / capacity, NULL) AS fill_rate,
       if(capacity > 0, enrolled + completed > capacity, NULL) AS over_capacity
FROM totals
