SELECT * EXCLUDE (scope, area) FROM report_records WHERE scope = 'country'
