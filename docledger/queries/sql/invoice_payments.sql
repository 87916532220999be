-- uses: original_invoices
SELECT i.document_id, count(r.document_id) AS receipt_count,
    coalesce(sum(r.total_amount), 0) AS paid_total, max(r.document_date) AS paid_on
FROM original_invoices i
LEFT JOIN (FROM valid_originals WHERE document_type = 'receipt') r
    ON nullif(r.vendor_key, '') = i.vendor_key
    AND nullif(upper(r.invoice_number), '') = upper(i.invoice_number)
    AND (r.currency <> i.currency) IS NOT TRUE
GROUP BY i.document_id
