WITH located AS (
    SELECT month, sex, age_band, outcome, classification, icu, covid_vaccinated, flu_vaccinated,
        municipality_code, region_code, municipalities.state AS home_state
    FROM latest_rows LEFT JOIN municipalities ON municipality_code = home_code
),
after_municipalities AS (
    SELECT *, CASE WHEN municipality_code IS NOT NULL
        AND count(*) OVER (PARTITION BY month, sex, age_band, municipality_code) >= 5
        THEN 'municipality' END AS placed
    FROM located
),
after_regions AS (
    SELECT * REPLACE (coalesce(placed, CASE WHEN region_code IS NOT NULL
        AND count(*) OVER (PARTITION BY placed, month, sex, age_band, region_code) >= 5
        THEN 'region' END) AS placed)
    FROM after_municipalities
),
after_states AS (
    SELECT * REPLACE (coalesce(placed, CASE WHEN home_state IS NOT NULL
        AND count(*) OVER (PARTITION BY placed, month, sex, age_band, home_state) >= 5
        THEN 'state' END) AS placed)
    FROM after_regions
),
levelled AS (
    SELECT *, coalesce(placed, CASE
        WHEN count(*) OVER (PARTITION BY placed, month, sex, age_band) >= 5 THEN 'country'
        ELSE 'suppressed' END) AS level
    FROM after_states
)
SELECT level,
    CASE level WHEN 'municipality' THEN municipality_code::VARCHAR
        WHEN 'region' THEN region_code::VARCHAR WHEN 'state' THEN home_state END AS place,
    CASE WHEN level <> 'suppressed' THEN month END AS month,
    CASE WHEN level <> 'suppressed' THEN sex END AS sex,
    CASE WHEN level <> 'suppressed' THEN age_band END AS age_band,
    outcome, classification, icu, covid_vaccinated, flu_vaccinated
FROM levelled
