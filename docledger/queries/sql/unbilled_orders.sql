-- uses: judged_headers
SELECT po_number, min(ingested_at) FILTER (document_type = 'purchase_order') AS order_seen_at,
    order_seen_at + INTERVAL 1440 HOURS AS deadline,
    min(ingested_at) FILTER (document_type = 'invoice') AS first_invoice_at
FROM judged_headers WHERE validation_status = 'VALID' AND po_number <> '' GROUP BY po_number
HAVING deadline < (SELECT max(ingested_at) FROM extracted_documents)
    AND (first_invoice_at IS NULL OR first_invoice_at > deadline)
