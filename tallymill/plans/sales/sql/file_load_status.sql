-- Whether each file loads, and at which record it fails.
-- uses: checked_records
SELECT source_file, count(*) AS records,
       CASE WHEN bool_or(error = 'bad_json') THEN 'bad_json'
            WHEN count(error) > 0 THEN 'bad_record'
            ELSE 'ok' END AS status,
       coalesce(min(position) FILTER (error = 'bad_json'), min(position) FILTER (error IS NOT NULL))
           AS first_bad_position
FROM checked_records
GROUP BY source_file
