-- uses: normalize_headers
-- One row per header field of each row, as text.
SELECT document_id, source_file_path, kind, field_name, field_value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR), document_type AS kind FROM normalize_headers)
UNPIVOT INCLUDE NULLS (
    field_value FOR field_name IN (document_type,
        document_number, invoice_number, purchase_order_number, receipt_number, document_date,
        due_date, requested_ship_date, currency, seller_name, buyer_name, bill_to_address,
        ship_to_address, payment_method, payment_terms, notes, subtotal, tax_amount,
        shipping_amount, discount_amount, total_amount)
)
