SELECT case_id, unnest(case_values) FROM first_rows
