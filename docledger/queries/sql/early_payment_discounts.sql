-- uses: invoice_payments
SELECT document_id, vendor_key, currency, total_amount,
    TRY_CAST(offer.percent AS DECIMAL(4, 2)) AS discount_percent,
    round(CAST(total_amount AS DECIMAL(24, 2)) * discount_percent * 0.01, 2) AS discount_amount,
    document_date + TRY_CAST(offer.days AS INTEGER) AS discount_deadline, paid_on, paid_total,
    CASE
        WHEN receipt_count = 0 THEN 'NOT_PAID'
        WHEN paid_total + discount_amount - total_amount < -0.02 THEN 'PARTLY_PAID'
        WHEN paid_on IS NULL OR document_date IS NULL THEN 'UNDATED'
        WHEN paid_on > discount_deadline AND total_amount - paid_total > 0.02 THEN 'DEDUCTED_LATE'
        WHEN paid_on > discount_deadline THEN 'MISSED'
        WHEN paid_total + discount_amount - total_amount > 0.02 THEN 'NOT_DEDUCTED'
        ELSE 'TAKEN'
    END AS discount_status
FROM (
    SELECT * EXCLUDE (discount_amount), regexp_extract(
        payment_terms,
        '(?i)(?:^|[^\d./])(\d\d?(?:\.\d\d?)?) *(?:% */?|/) *(\d{1,3})(?: *days)?[ ,]*n',
        ['percent', 'days']
    ) AS offer
    FROM original_invoices
) JOIN invoice_payments USING (document_id)
WHERE discount_percent > 0
