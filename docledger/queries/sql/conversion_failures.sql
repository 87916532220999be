-- uses: judged_headers, judged_lines
-- Without raw_value, whose form is free.
WITH header_values AS (
    UNPIVOT (
        SELECT source_file_path, document_id, response,
            COLUMNS('_date$|_amount$|^subtotal$') IS NULL
        FROM typed_headers
    ) ON COLUMNS(* EXCLUDE (source_file_path, document_id, response)) INTO NAME field VALUE is_null
), item_values AS (
    SELECT row_id, line_position, item_json,
        unnest(['line_number', 'quantity', 'unit_price', 'amount']) AS field,
        unnest([TRY_CAST(item_json ->> '$.line_number.value' AS INTEGER) IS NULL,
            quantity IS NULL, unit_price IS NULL, line_amount IS NULL]) AS is_null
    FROM judged_lines
)
SELECT source_file_path, field AS field_name, NULL AS line_position, document_id
FROM header_values WHERE is_null AND (response ->> ('$.' || field || '.value')) IS NOT NULL
UNION
SELECT source_file_path, field, line_position, document_id
FROM item_values JOIN judged_headers USING (row_id)
WHERE is_null AND (item_json ->> ('$.' || field || '.value')) IS NOT NULL
UNION
SELECT source_file_path, 'line_items', NULL, document_id
FROM judged_headers WHERE json_type(response, '$.line_items') NOT IN ('ARRAY', 'NULL')
UNION
SELECT source_file_path, 'extracted_document', NULL, document_id
FROM extracted_documents WHERE NOT json_valid(extracted_document)
