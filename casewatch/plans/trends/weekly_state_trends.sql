SELECT own.state, own.week, own.cases,
    coalesce(previous.cases, 0) AS previous_cases,
    coalesce(year_ago.cases, 0) AS year_ago_cases,
    (own.cases / previous.cases - 1) * 100 AS week_growth_pct,
    (own.cases / year_ago.cases - 1) * 100 AS year_growth_pct
FROM state_weeks AS own
LEFT JOIN state_weeks AS previous
    ON previous.state IS NOT DISTINCT FROM own.state AND previous.week = own.week - 7
LEFT JOIN state_weeks AS year_ago
    ON year_ago.state IS NOT DISTINCT FROM own.state AND year_ago.week = own.week - 364
