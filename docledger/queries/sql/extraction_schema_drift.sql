WITH answers AS (
    SELECT extracted_at, json_extract(
        CASE WHEN json_valid(extracted_document) THEN extracted_document END, '$.response')
            AS response
    FROM extracted_documents
), members AS (
    SELECT extracted_at, unnest(json_keys(response)) AS field_name,
        unnest(json_extract(response, '$.*')) AS member
    FROM answers WHERE json_type(response) = 'OBJECT'
), kinds AS (
    SELECT extracted_at, field_name,
        CASE WHEN field_name = 'line_items' THEN json_type(member)
            ELSE coalesce(json_type(member, '$.value'), 'unwrapped') END AS kind
    FROM members
    UNION ALL
    SELECT extracted_at, NULL, 'unreadable' FROM answers
    WHERE json_type(response) IS DISTINCT FROM 'OBJECT'
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number'
        ELSE lower(kind) END AS value_kind,
    coalesce(field_name IN ('line_items', 'document_type',
        'document_number', 'invoice_number', 'purchase_order_number', 'receipt_number',
        'document_date',
        'due_date', 'requested_ship_date', 'currency', 'seller_name', 'buyer_name',
        'bill_to_address',
        'ship_to_address', 'payment_method', 'payment_terms', 'notes', 'subtotal', 'tax_amount',
        'shipping_amount', 'discount_amount', 'total_amount'), false) AS is_known,
    count(*) AS row_count, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM kinds GROUP BY ALL
