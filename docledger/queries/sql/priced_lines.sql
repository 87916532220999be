-- uses: original_invoices, judged_lines
SELECT i.document_id, line_position, vendor_key, i.currency, item, unit_price, document_date
FROM original_invoices i JOIN judged_lines USING (row_id)
WHERE line_validation_status = 'VALID' AND unit_price > 0
    AND vendor_key <> '' AND i.currency <> '' AND item <> ''
