-- uses: first_copies
SELECT document_id, total_amount, calculated_total,
    CASE WHEN total_variance IS NOT NULL
        THEN CAST(total_amount AS DECIMAL(38, 2)) - calculated_total END AS gap,
    CASE
        WHEN gap IS NULL THEN 'OVERFLOW'
        WHEN subtotal IS NULL THEN 'NO_SUBTOTAL'
        WHEN abs(gap) <= 0.10 THEN 'ROUNDING'
        WHEN total_amount = 100 * CAST(calculated_total AS DECIMAL(30, 2)) THEN 'DECIMAL_POINT_LOST'
        WHEN abs(gap + tax_amount) <= 0.02 THEN 'TAX_COUNTED_TWICE'
        WHEN abs(gap - discount_amount) <= 0.02 THEN 'DISCOUNT_COUNTED_TWICE'
        WHEN tax_amount IS NULL AND gap > 0 THEN 'TAX_MISSING'
        ELSE 'UNEXPLAINED'
    END AS cause
FROM first_copies WHERE validation_status = 'TOTAL_MISMATCH'
