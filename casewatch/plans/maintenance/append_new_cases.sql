SELECT * FROM appended_cases
