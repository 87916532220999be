-- uses: classify_documents, extract_labelled_fields, canonical_values
-- What the vocabulary finds under each path, before card numbers are masked.
WITH fields AS (
    SELECT source_file_path,
        any_value(raw_value) FILTER (field_name = 'document_number') AS document_number,
        any_value(raw_value) FILTER (field_name = 'invoice_number') AS invoice_number,
        any_value(raw_value) FILTER (field_name = 'purchase_order_number') AS purchase_order_number,
        any_value(raw_value) FILTER (field_name = 'receipt_number') AS receipt_number,
        any_value(date_value) FILTER (field_name = 'document_date') AS document_date,
        any_value(date_value) FILTER (field_name = 'due_date') AS due_date,
        any_value(date_value) FILTER (field_name = 'requested_ship_date') AS requested_ship_date,
        any_value(currency_code) FILTER (field_name = 'currency') AS currency,
        any_value(raw_value) FILTER (field_name = 'seller_name') AS seller_name,
        any_value(raw_value) FILTER (field_name = 'buyer_name') AS buyer_name,
        any_value(raw_value) FILTER (field_name = 'bill_to_address') AS bill_to_address,
        any_value(raw_value) FILTER (field_name = 'ship_to_address') AS ship_to_address,
        any_value(raw_value) FILTER (field_name = 'payment_method') AS payment_method,
        any_value(raw_value) FILTER (field_name = 'payment_terms') AS payment_terms,
        any_value(raw_value) FILTER (field_name = 'notes') AS notes,
        any_value(number_value) FILTER (field_name = 'subtotal') AS subtotal,
        any_value(number_value) FILTER (field_name = 'tax_amount') AS tax_amount,
        any_value(number_value) FILTER (field_name = 'shipping_amount') AS shipping_amount,
        any_value(number_value) FILTER (field_name = 'discount_amount') AS discount_amount,
        any_value(number_value) FILTER (field_name = 'total_amount') AS total_amount
    FROM extract_labelled_fields NATURAL LEFT JOIN canonical_values
    GROUP BY source_file_path
)
SELECT document_id, source_file_path, document_type,
    coalesce(document_number, CASE document_type
        WHEN 'invoice' THEN invoice_number
        WHEN 'purchase_order' THEN purchase_order_number
        WHEN 'receipt' THEN receipt_number
    END) AS document_number,
    fields.* EXCLUDE (source_file_path, document_number)
FROM classify_documents LEFT JOIN fields USING (source_file_path)
