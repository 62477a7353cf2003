SELECT area::BIGINT AS municipality_code, municipality_name, indicators.* EXCLUDE (scope, area)
FROM indicators LEFT JOIN municipalities ON area = municipality_code::VARCHAR
WHERE scope = 'municipality'
