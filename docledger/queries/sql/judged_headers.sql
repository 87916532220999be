-- uses: typed_headers
-- DuckDB's upper() does not expand the sharp s, hence the replace().
SELECT *,
    TRY_CAST(
        CAST(coalesce(subtotal, 0) AS DECIMAL(38, 2)) + coalesce(tax_amount, 0)
        + coalesce(shipping_amount, 0) - coalesce(discount_amount, 0)
        AS DECIMAL(18, 2)) AS calculated_total,
    TRY_CAST(abs(CAST(total_amount AS DECIMAL(38, 2)) - calculated_total) AS DECIMAL(18, 2))
        AS total_variance,
    CASE
        WHEN document_type IS NULL THEN 'MISSING_DOCUMENT_TYPE'
        WHEN document_type NOT IN ('invoice', 'purchase_order', 'receipt')
            THEN 'UNSUPPORTED_DOCUMENT_TYPE'
        WHEN business_document_number IS NULL THEN 'MISSING_DOCUMENT_NUMBER'
        WHEN total_amount IS NULL THEN 'MISSING_TOTAL_AMOUNT'
        WHEN total_amount < 0 THEN 'INVALID_TOTAL_AMOUNT'
        WHEN total_variance <= 0.02 THEN 'VALID'
        ELSE 'TOTAL_MISMATCH'
    END AS validation_status,
    upper(replace(seller_name, 'ß', 'SS')) AS vendor_key,
    upper(replace(buyer_name, 'ß', 'SS')) AS buyer_key,
    regexp_replace(upper(invoice_number), '[^A-Z0-9]', '', 'g') AS number_key,
    upper(CASE document_type
        WHEN 'purchase_order' THEN business_document_number
        WHEN 'invoice' THEN purchase_order_number
    END) AS po_number
FROM typed_headers
