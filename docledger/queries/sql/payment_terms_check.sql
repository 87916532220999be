-- uses: original_invoices
SELECT document_id, payment_terms, due_date,
    coalesce(
        TRY_CAST(regexp_extract(lower(payment_terms), 'net *(\d{1,3})(\D|$)', 1) AS INTEGER),
        CASE WHEN payment_terms ILIKE '%due on receipt%' THEN 0 END) AS net_days,
    document_date + net_days AS expected_due_date, due_date - expected_due_date AS days_off,
    CASE
        WHEN net_days IS NULL THEN 'UNKNOWN_TERMS'
        WHEN document_date IS NULL THEN 'NO_INVOICE_DATE'
        WHEN due_date IS NULL THEN 'NO_DUE_DATE'
        WHEN days_off < 0 THEN 'DUE_TOO_EARLY'
        WHEN days_off > 0 THEN 'DUE_TOO_LATE'
        ELSE 'CONSISTENT'
    END AS terms_status
FROM original_invoices
