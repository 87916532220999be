-- uses: three_way_match, match_credit_notes, payment_terms_check, duplicate_invoices
-- uses: invoice_replacement_chains, gold_invoice_po_reconciliation
WITH decided AS (
    SELECT document_id, upper(i.buyer_name) AS buyer_key, i.vendor_key, i.currency,
        net_amount - paid_total AS open_amount, coalesce(i.due_date, expected_due_date) AS pay_by,
        CASE
            WHEN open_amount <= 0.02 THEN 'SETTLED'
            WHEN (buyer_key <> '' AND i.vendor_key <> '' AND i.invoice_number <> ''
                AND i.currency <> '' AND pay_by IS NOT NULL) IS NOT TRUE THEN 'HOLD_INCOMPLETE'
            WHEN document_id IN (SELECT document_id FROM duplicate_invoices) THEN 'HOLD_DUPLICATE'
            WHEN EXISTS (
                FROM invoice_replacement_chains c WHERE c.is_superseded
                    AND c.vendor_key = i.vendor_key AND c.invoice_key = upper(i.invoice_number)
            ) THEN 'HOLD_SUPERSEDED'
            WHEN order_status = 'ORDER_EXCEEDED' OR document_id NOT IN (
                SELECT invoice_document_id FROM gold_invoice_po_reconciliation
                WHERE match_status IN ('MATCHED', 'INVOICE_HAS_NO_PO_NUMBER')
            ) THEN 'HOLD_ORDER'
            WHEN pay_by > DATE '2024-12-31' THEN 'NOT_DUE'
            ELSE 'PAY'
        END AS decision
    FROM original_invoices i
    JOIN three_way_match USING (document_id)
    JOIN match_credit_notes USING (document_id)
    JOIN payment_terms_check USING (document_id)
)
SELECT *, CASE WHEN decision = 'PAY'
    THEN sum(open_amount) OVER (PARTITION BY buyer_key, vendor_key, currency, decision)
END AS payment_total
FROM decided
