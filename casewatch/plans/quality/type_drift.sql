SELECT own.source_file, column_name, base.data_type AS base_type, own.data_type
FROM extract_columns AS own JOIN extract_columns AS base USING (column_name)
WHERE base.source_file = (SELECT min(source_file) FROM headers) AND own.data_type <> base.data_type
