SELECT flows.*, cases / sum(cases) OVER (PARTITION BY home_code) * 100 AS home_share_pct,
    home.state <> care.state AS crosses_state
FROM flows
LEFT JOIN municipalities AS home ON home_code = home.municipality_code
LEFT JOIN municipalities AS care ON care_code = care.municipality_code
