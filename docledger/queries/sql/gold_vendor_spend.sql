-- uses: spend_rows
SELECT spend_month, vendor_name, currency, document_type,
    count(DISTINCT document_id) AS document_count, sum(subtotal) AS subtotal_amount,
    sum(tax_amount) AS tax_amount, sum(shipping_amount) AS shipping_amount,
    sum(total_amount) AS total_spend
FROM spend_rows GROUP BY ALL
