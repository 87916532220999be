-- uses: gold_invoice_po_reconciliation
WITH missing AS (
    SELECT upper(invoice_po_number) AS quoted, count(DISTINCT invoice_document_id) AS invoice_count
    FROM gold_invoice_po_reconciliation WHERE match_status = 'PO_NOT_FOUND' GROUP BY ALL
), all_orders AS (
    SELECT *, validation_status = 'VALID' AS is_valid FROM judged_headers
    WHERE document_type = 'purchase_order'
), witnessed AS (
    SELECT *,
        (SELECT min(document_id) FROM all_orders WHERE NOT is_valid AND po_number = quoted)
            AS rejected,
        (SELECT min(document_id) FROM all_orders
            WHERE is_valid AND upper(purchase_order_number) = quoted) AS misfiled,
        (SELECT min(document_id) FROM all_orders
            WHERE is_valid AND nullif(regexp_replace(po_number, '[^A-Z0-9]', '', 'g'), '')
                = regexp_replace(quoted, '[^A-Z0-9]', '', 'g')) AS repunctuated
    FROM missing
)
SELECT quoted AS po_number, invoice_count,
    CASE
        WHEN rejected IS NOT NULL THEN 'ORDER_REJECTED'
        WHEN misfiled IS NOT NULL THEN 'OTHER_NUMBER_FIELD'
        WHEN repunctuated IS NOT NULL THEN 'PUNCTUATION'
        ELSE 'UNKNOWN'
    END AS cause,
    coalesce(rejected, misfiled, repunctuated) AS order_document_id
FROM witnessed
