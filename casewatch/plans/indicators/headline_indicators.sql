SELECT * EXCLUDE (scope, area) FROM indicators WHERE scope = 'country'
