-- Raw lines with fewer than 85 comma-separated fields.
SELECT line_no, value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM bid_log_lines
WHERE len(string_split(value, ',')) < 85
