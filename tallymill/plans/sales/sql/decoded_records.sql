-- Each record's JSON type and keys, and those of its values that have the right type.
WITH documents AS (
    SELECT record_no, source_file, body, if(json_valid(body), body, NULL) AS doc FROM sales_records
)
SELECT record_no, source_file, body, json_type(doc) AS kind, json_keys(doc) AS keys,
       if(json_type(doc, '$.region') = 'VARCHAR', doc ->> '$.region', NULL) AS region,
       if(json_type(doc, '$.category') = 'VARCHAR', doc ->> '$.category', NULL) AS category,
       if(json_type(doc, '$.month') = 'VARCHAR', doc ->> '$.month', NULL) AS month,
       if(json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(doc ->> '$.amount' AS DOUBLE), NULL) AS amount,
       json_type(doc, '$.category') AS category_kind,
       '[^\t-\r\x85\pZ]' AS visible
FROM documents
