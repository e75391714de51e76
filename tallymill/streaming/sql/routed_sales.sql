-- Both sinks of the validating stream, one row per record.
-- uses: valid_sales
SELECT record_no, if(amount IS NULL, 'rejected', 'valid') AS outcome, month, region, category,
       amount, coalesce(amount > 1000, false) AS high_value
FROM sales_records LEFT JOIN valid_sales USING (record_no)
