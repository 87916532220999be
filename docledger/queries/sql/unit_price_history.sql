-- uses: priced_lines
WITH days AS (
    SELECT vendor_key, currency, item, document_date, max(unit_price) AS unit_price
    FROM priced_lines WHERE document_date IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_key, currency, item ORDER BY document_date)
        - row_number() OVER (PARTITION BY vendor_key, currency, item,
            unit_price ORDER BY document_date)
        AS run
    FROM days
), periods AS (
    SELECT vendor_key, currency, item, unit_price, run, min(document_date) AS valid_from,
        count(*) AS day_count
    FROM runs GROUP BY ALL
)
SELECT vendor_key, currency, item, valid_from, lead(valid_from) OVER article AS valid_to,
    unit_price,
    day_count, (unit_price - lag(unit_price) OVER article) / lag(unit_price) OVER article
        AS price_change
FROM periods WINDOW article AS (PARTITION BY vendor_key, currency, item ORDER BY valid_from)
