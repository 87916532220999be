-- uses: three_way_match
SELECT m.vendor_key, m.currency,
    CASE
        WHEN due_date IS NULL THEN 'NO_DUE_DATE'
        WHEN DATE '2024-12-31' - due_date > 90 THEN 'DAYS_OVER_90'
        WHEN DATE '2024-12-31' - due_date > 60 THEN 'DAYS_61_90'
        WHEN DATE '2024-12-31' - due_date > 30 THEN 'DAYS_31_60'
        WHEN DATE '2024-12-31' - due_date > 0 THEN 'DAYS_1_30'
        ELSE 'NOT_DUE'
    END AS age_bucket,
    count(*) AS invoice_count, sum(m.total_amount - paid_total) AS open_amount,
    min(due_date) AS oldest_due_date
FROM three_way_match m JOIN original_invoices USING (document_id)
WHERE m.total_amount - paid_total > 0.02 GROUP BY ALL
