-- uses: judged_headers
WITH items AS (
    SELECT row_id, document_id, document_type, business_document_number, currency,
        unnest(json_extract(response, '$.line_items[*]')) AS item_json,
        generate_subscripts(json_extract(response, '$.line_items[*]'), 1) AS line_position
    FROM judged_headers
    WHERE json_type(response, '$.line_items') = 'ARRAY'
)
SELECT *,
    CAST(coalesce(TRY_CAST(item_json ->> '$.line_number.value' AS INTEGER), line_position)
        AS INTEGER)
        AS line_number,
    trim(item_json ->> '$.description.value', ' ') AS description,
    lower(description) AS item,
    TRY_CAST(item_json ->> '$.quantity.value' AS DECIMAL(18, 4)) AS quantity,
    TRY_CAST(item_json ->> '$.unit_price.value' AS DECIMAL(18, 4)) AS unit_price,
    TRY_CAST(item_json ->> '$.amount.value' AS DECIMAL(18, 2)) AS line_amount,
    TRY_CAST(round(CAST(quantity AS DECIMAL(19, 4)) * unit_price, 2) AS DECIMAL(18, 2))
        AS calculated_line_amount,
    TRY_CAST(abs(CAST(line_amount AS DECIMAL(38, 2)) - calculated_line_amount) AS DECIMAL(18, 2))
        AS line_amount_variance,
    CASE
        WHEN description IS NULL THEN 'MISSING_DESCRIPTION'
        WHEN line_amount IS NULL THEN 'MISSING_LINE_AMOUNT'
        WHEN quantity IS NULL OR unit_price IS NULL OR line_amount_variance <= 0.02 THEN 'VALID'
        ELSE 'LINE_AMOUNT_MISMATCH'
    END AS line_validation_status
FROM items
