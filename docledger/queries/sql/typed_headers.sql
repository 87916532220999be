-- uses: responses
SELECT responses.*,
    lower(trim(response ->> '$.document_type.value', ' ')) AS document_type,
    trim(response ->> '$.document_number.value', ' ') AS document_number,
    trim(response ->> '$.invoice_number.value', ' ') AS invoice_number,
    trim(response ->> '$.purchase_order_number.value', ' ') AS purchase_order_number,
    trim(response ->> '$.receipt_number.value', ' ') AS receipt_number,
    coalesce(document_number, invoice_number, purchase_order_number, receipt_number)
        AS business_document_number,
    CAST(try_strptime(
        regexp_extract(response ->> '$.document_date.value', date_shape, 1),
        ['%Y-%m-%d', '%Y-%m', '%Y']
    ) AS DATE) AS document_date,
    CAST(try_strptime(
        regexp_extract(response ->> '$.due_date.value', date_shape, 1), ['%Y-%m-%d', '%Y-%m', '%Y']
    ) AS DATE) AS due_date,
    CAST(try_strptime(
        regexp_extract(response ->> '$.requested_ship_date.value', date_shape, 1),
        ['%Y-%m-%d', '%Y-%m', '%Y']
    ) AS DATE) AS requested_ship_date,
    upper(trim(response ->> '$.currency.value', ' ')) AS currency,
    trim(response ->> '$.seller_name.value', ' ') AS seller_name,
    trim(response ->> '$.buyer_name.value', ' ') AS buyer_name,
    response ->> '$.bill_to_address.value' AS bill_to_address,
    response ->> '$.ship_to_address.value' AS ship_to_address,
    response ->> '$.payment_method.value' AS payment_method,
    response ->> '$.payment_terms.value' AS payment_terms,
    response ->> '$.notes.value' AS notes,
    TRY_CAST(response ->> '$.subtotal.value' AS DECIMAL(18, 2)) AS subtotal,
    TRY_CAST(response ->> '$.tax_amount.value' AS DECIMAL(18, 2)) AS tax_amount,
    TRY_CAST(response ->> '$.shipping_amount.value' AS DECIMAL(18, 2)) AS shipping_amount,
    abs(TRY_CAST(response ->> '$.discount_amount.value' AS DECIMAL(18, 2))) AS discount_amount,
    TRY_CAST(response ->> '$.total_amount.value' AS DECIMAL(18, 2)) AS total_amount
FROM responses, (SELECT '^ *(\d{4}(-\d\d?){0,2})([T ]\d.*)? *$' AS date_shape)
