-- uses: valid_originals, judged_lines
WITH weights AS (
    SELECT d.document_id, line_position, description, d.currency, line_amount,
        CAST(CAST(total_amount AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS total,
        CAST(CAST(line_amount AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS weight,
        sum(weight) OVER (PARTITION BY d.document_id) AS all_weights
    FROM valid_originals d JOIN judged_lines USING (row_id)
    WHERE d.document_type IN ('invoice', 'receipt') AND line_amount > 0
), shares AS (
    SELECT *, total * weight // all_weights AS share,
        total - sum(share) OVER (PARTITION BY document_id) AS left_over,
        row_number() OVER (
            PARTITION BY document_id ORDER BY total * weight % all_weights DESC, line_position)
                AS claim,
        CAST(share + (claim <= left_over)::INTEGER AS DECIMAL(20, 0)) * 0.01 AS allocated_total
    FROM weights
)
SELECT document_id, line_position, description, currency, line_amount,
    allocated_total - line_amount AS allocated_charges, allocated_total
FROM shares
