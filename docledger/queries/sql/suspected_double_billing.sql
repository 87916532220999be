-- uses: original_invoices
SELECT later.document_id, vendor_key, currency, total_amount, count(*) AS twin_count,
    last(earlier.document_id ORDER BY earlier.document_date, earlier.document_id)
        AS previous_document_id,
    min(later.document_date - earlier.document_date) AS days_apart
FROM original_invoices later
JOIN original_invoices earlier USING (vendor_key, buyer_key, currency, total_amount)
WHERE vendor_key <> '' AND total_amount > 0 AND later.number_key <> '' AND earlier.number_key <> ''
    AND later.number_key <> earlier.number_key
    AND later.document_date - earlier.document_date BETWEEN 0 AND 7
    AND (earlier.document_date < later.document_date OR earlier.document_id < later.document_id)
GROUP BY ALL
