-- uses: judged_lines
SELECT document_id, document_type, business_document_number, line_number, description, quantity,
    unit_price, line_amount, calculated_line_amount, line_amount_variance, line_validation_status,
    currency
FROM judged_lines
