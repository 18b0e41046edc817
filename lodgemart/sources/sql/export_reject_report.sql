SELECT line_id, file_name, line_no, reason FROM $parsed_export_lines WHERE reason IS NOT NULL
