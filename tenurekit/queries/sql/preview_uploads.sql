SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no)::INT - 1 AS row_no, line_no, line_text
FROM upload_lines WHERE line_text <> '' QUALIFY row_no <= 5
