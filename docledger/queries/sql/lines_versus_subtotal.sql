-- uses: valid_originals, line_totals
SELECT document_id, document_type, subtotal, coalesce(lines, 0) AS line_count,
    coalesce(failed_lines, 0) AS failed_line_count, line_total, line_total - subtotal AS gap,
    CASE
        WHEN lines IS NULL THEN 'NO_LINES'
        WHEN subtotal IS NULL THEN 'NO_SUBTOTAL'
        WHEN amounts < lines THEN 'INCOMPLETE_LINES'
        WHEN abs(gap) > 0.02 THEN 'SUBTOTAL_MISMATCH'
        ELSE 'CONSISTENT'
    END AS check_status
FROM valid_originals LEFT JOIN line_totals USING (row_id)
