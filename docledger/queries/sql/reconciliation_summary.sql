-- uses: gold_invoice_po_reconciliation
WITH best AS (
    SELECT *, upper(replace(invoice_vendor_name, 'ß', 'SS')) AS vendor_key
    FROM gold_invoice_po_reconciliation
    QUALIFY row_number() OVER (PARTITION BY invoice_document_id ORDER BY
        list_position(['MATCHED', 'INVOICE_EXCEEDS_PO', 'CURRENCY_MISMATCH', 'VENDOR_MISMATCH',
            'PO_NOT_FOUND', 'INVOICE_HAS_NO_PO_NUMBER'], match_status),
        invoice_total DESC, vendor_key NULLS LAST, invoice_currency NULLS LAST) = 1
)
SELECT vendor_key, invoice_currency, match_status, count(*) AS invoice_count,
    sum(invoice_total) AS invoice_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor_key, invoice_currency) AS invoice_share
FROM best GROUP BY vendor_key, invoice_currency, match_status
