-- Each file with what its manifest states; a value of the wrong JSON type is null.
WITH documents AS (
    SELECT *, if(json_valid(manifest), manifest, NULL) AS doc,
           ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM census_files
)
SELECT file_name, content, manifest, json_type(doc) AS kind,
       [
           k FOR k IN ['expected_columns', 'expected_rows', 'sha256', 'size_bytes']
           IF NOT list_contains(json_keys(doc), k)
       ] AS absent,
       if(json_type(doc, '$.size_bytes') IN numbers, doc ->> '$.size_bytes', NULL)::DOUBLE
           AS stated_size,
       if(json_type(doc, '$.sha256') = 'VARCHAR', lower(doc ->> '$.sha256'), NULL) AS stated_sha256,
       if(json_type(doc, '$.expected_rows') IN numbers, doc ->> '$.expected_rows', NULL)::DOUBLE
           AS stated_rows,
       if(json_type(doc, '$.expected_columns') IN numbers,
          doc ->> '$.expected_columns', NULL)::DOUBLE AS stated_columns
FROM documents
