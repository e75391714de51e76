-- The records of a wrong structure.
-- uses: checked_records
SELECT record_no, source_file, position, error,
       CASE error WHEN 'missing_keys' THEN absent
                  WHEN 'bad_text' THEN [bad_text]
                  WHEN 'bad_amount' THEN ['amount']
                  ELSE [] END AS fields
FROM checked_records
WHERE error IS NOT NULL
