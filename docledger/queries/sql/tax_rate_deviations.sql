-- uses: original_invoices
-- DuckDB divides decimals as doubles, so the rate is worked out in whole cents.
WITH rated AS (
    SELECT *, CAST(CAST(coalesce(tax_amount, 0) AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS tax,
        CAST(CAST(subtotal AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS base,
        CAST(sign(tax) * ((20000 * abs(tax) + base) // (2 * base)) AS DECIMAL(26, 0)) * 0.01
            AS tax_percent
    FROM original_invoices WHERE subtotal >= 10 AND vendor_key <> ''
)
SELECT document_id, vendor_key, subtotal, tax_amount, tax_percent,
    quantile_disc(tax_percent, 0.5) OVER vendor AS usual_percent,
    count(*) OVER vendor AS invoice_count
FROM rated WINDOW vendor AS (PARTITION BY vendor_key)
QUALIFY invoice_count >= 5 AND abs(tax_percent - usual_percent) > 0.5
