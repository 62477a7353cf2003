SELECT area AS state, * EXCLUDE (scope, area) FROM report_records WHERE scope = 'state'
