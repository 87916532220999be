-- uses: priced_lines
SELECT * EXCLUDE (document_date), quantile_disc(unit_price, 0.5) OVER article AS median_price,
    count(*) OVER article AS line_count, unit_price / median_price AS price_ratio
FROM priced_lines WINDOW article AS (PARTITION BY vendor_key, currency, item)
QUALIFY line_count >= 5
    AND (unit_price - median_price > median_price OR unit_price < median_price - unit_price)
