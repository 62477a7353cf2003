SELECT source_file, line_no, len(names) AS expected_fields, len(fields) AS seen_fields, line_text
FROM data_lines WHERE len(fields) > len(names)
