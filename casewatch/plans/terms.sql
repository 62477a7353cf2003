-- The common table expressions that every statement beside a query may use.

-- Delivered files, from lines to records.
split_lines AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS place,
        [
            CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                ELSE field END
            FOR field IN regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
        ] AS fields
    FROM extract_lines
    WHERE source_file LIKE '%.csv' AND source_file NOT LIKE '%/%'
        AND NOT regexp_full_match(line_text, ' *')
),
headers AS (
    SELECT source_file, fields AS names, list_has_all(fields, [
        'NU_NOTIFIC', 'DT_NOTIFIC', 'CS_SEXO', 'EVOLUCAO', 'CLASSI_FIN', 'UTI', 'VACINA_COV',
        'VACINA', 'SG_UF'
    ]) AS complete
    FROM split_lines WHERE place = 1
),
data_lines AS (FROM split_lines JOIN headers USING (source_file) WHERE place > 1),
records AS (FROM data_lines WHERE len(fields) <= len(names)),

-- Notifications and records follow the same rules, so they are read together and parted after.
raw_rows AS NOT MATERIALIZED (
    SELECT NULL AS complete, * FROM notifications
    UNION ALL BY NAME
    SELECT complete, source_file, line_no AS source_row,
        fields[list_position(names, 'NU_NOTIFIC')] AS nu_notific,
        fields[list_position(names, 'DT_NOTIFIC')] AS dt_notific,
        fields[list_position(names, 'CS_SEXO')] AS cs_sexo,
        fields[list_position(names, 'EVOLUCAO')] AS evolucao,
        fields[list_position(names, 'CLASSI_FIN')] AS classi_fin,
        fields[list_position(names, 'UTI')] AS uti,
        fields[list_position(names, 'VACINA_COV')] AS vacina_cov,
        fields[list_position(names, 'VACINA')] AS vacina,
        fields[list_position(names, 'SG_UF')] AS sg_uf,
        fields[list_position(names, 'HOSPITAL')] AS hospital,
        fields[list_position(names, 'DT_ENTUTI')] AS dt_entuti,
        fields[list_position(names, 'DT_SAIDUTI')] AS dt_saiduti,
        fields[list_position(names, 'ID_MN_RESI')] AS id_mn_resi,
        fields[list_position(names, 'OBSERVA')] AS observa
    FROM records
),
filled_rows AS NOT MATERIALIZED (
    SELECT complete, source_file, source_row, published_at,
        [
            text FOR text IN [COLUMNS(* EXCLUDE (complete, source_file, source_row, published_at))]
            IF text NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            )
        ][1]
    FROM raw_rows
),
typed_rows AS NOT MATERIALIZED (
    SELECT *,
        [
            TRY_CAST(TRY_CAST(text AS DECIMAL(38, 18)) AS BIGINT)
            FOR text IN [COLUMNS(* EXCLUDE (complete, source_file, source_row, published_at))]
            IF regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                AND TRY_CAST(text AS DECIMAL(38, 18)) % 1 = 0
        ][1] AS "\0_number",
        [
            date FOR date IN [TRY_CAST(regexp_extract(
                COLUMNS('^dt_.*'),
                '^[\s\v]*(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?[\s\v]*$', 1
            ) AS DATE)]
            IF year(date) BETWEEN 1678 AND 2261
        ][1] AS "\0_date"
    FROM filled_rows
),
labelled_rows AS NOT MATERIALIZED (
    SELECT *, nu_notific_number AS case_id, dt_notific_date AS notified_on,
        CASE coalesce(cs_sexo, 'I')
            WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Feminino' WHEN 'I' THEN 'Ignorado' END AS sex,
        CASE if(evolucao IS NULL, 9, evolucao_number)
            WHEN 1 THEN 'Cura' WHEN 2 THEN 'Óbito' WHEN 3 THEN 'Óbito por outras causas'
            WHEN 9 THEN 'Ignorado' END AS outcome,
        CASE if(classi_fin IS NULL, 4, classi_fin_number)
            WHEN 1 THEN 'SRAG por Influenza' WHEN 2 THEN 'SRAG por outro vírus respiratório'
            WHEN 3 THEN 'SRAG por outro agente etiológico' WHEN 4 THEN 'SRAG não especificado'
            WHEN 5 THEN 'SRAG por COVID-19' END AS classification,
        CASE if(uti IS NULL, 9, uti_number)
            WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 9 THEN 'Ignorado' END AS icu,
        CASE if(vacina_cov IS NULL, 9, vacina_cov_number)
            WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 9 THEN 'Ignorado' END AS covid_vaccinated,
        CASE if(vacina IS NULL, 9, vacina_number)
            WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 9 THEN 'Ignorado' END AS flu_vaccinated,
        sg_uf AS state,
        co_mun_res_number AS home_code,
        co_mun_not_number AS care_code,
        CASE WHEN nu_idade_n_number BETWEEN 0 AND 120 THEN CASE tp_idade_number
            WHEN 1 THEN 0
            WHEN 2 THEN nu_idade_n_number // 120 * 10
            WHEN 3 THEN least(nu_idade_n_number // 10 * 10, 90) END END AS age_band,
        dt_saiduti_date - dt_entuti_date AS stay,
        date_trunc('month', notified_on)::DATE AS month,
        notified_on - dayofweek(notified_on)::INTEGER AS week
    FROM typed_rows
),
packed_rows AS NOT MATERIALIZED (
    SELECT *, struct_pack(
        notified_on, sex, outcome, classification, icu, covid_vaccinated, flu_vaccinated, state
    ) AS case_values
    FROM labelled_rows
),
decoded AS NOT MATERIALIZED (FROM packed_rows WHERE complete IS NULL),
decoded_records AS NOT MATERIALIZED (FROM packed_rows WHERE complete),

-- One row per case.
first_rows AS NOT MATERIALIZED (
    FROM decoded WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY source_file, source_row) = 1
),
latest_rows AS NOT MATERIALIZED (
    FROM decoded WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id ORDER BY published_at DESC, source_file DESC, source_row DESC) = 1
),
first_records AS NOT MATERIALIZED (
    FROM decoded_records WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY source_file, source_row) = 1
),
held_cases AS NOT MATERIALIZED (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (case_id))) AS case_values,
        date_trunc('month', notified_on)::DATE AS month,
        notified_on - dayofweek(notified_on)::INTEGER AS week
    FROM stored_cases
),
appended_cases AS (
    SELECT case_id, unnest(case_values), false AS inserted FROM held_cases
    UNION ALL
    SELECT case_id, unnest(case_values), true FROM first_rows ANTI JOIN stored_cases USING (case_id)
),

-- Counts.
state_days AS (
    SELECT state, notified_on AS date, count(*) AS cases
    FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY ALL
),
state_weeks AS (
    SELECT state, week, count(*) AS cases, count(*) FILTER (outcome = 'Óbito') AS deaths
    FROM held_cases WHERE week IS NOT NULL GROUP BY ALL
),
flows AS (
    SELECT home_code, care_code, count(*) AS cases, count(*) FILTER (icu = 'Sim') AS icu_cases
    FROM first_rows WHERE home_code IS NOT NULL AND care_code IS NOT NULL GROUP BY ALL
),

-- Indicators and series of the country, the states and the municipalities. The last row, which
-- is no case, keeps the country when the table is empty.
scoped_cases AS NOT MATERIALIZED (
    SELECT 'country' AS scope, * FROM held_cases
    UNION ALL BY NAME SELECT 'state' AS scope, state AS area, * FROM held_cases
    UNION ALL BY NAME
    SELECT 'municipality' AS scope, care_code::VARCHAR AS area, case_id, unnest(case_values)
    FROM first_rows
    UNION ALL BY NAME SELECT 'country' AS scope
),
indicators AS NOT MATERIALIZED (
    SELECT scope, area,
        CASE WHEN count(DISTINCT notified_on) >= 14 THEN 100 * (
            count(*) FILTER (recency <= 7) / count(*) FILTER (recency BETWEEN 8 AND 14) - 1
        ) END AS growth_pct,
        count(*) FILTER (outcome = 'Óbito') / nullif(count(case_id), 0) * 100 AS mortality_pct,
        count(*) FILTER (icu = 'Sim') / nullif(count(case_id), 0) * 100 AS icu_pct,
        count(*) FILTER (covid_vaccinated = 'Sim') / nullif(count(case_id), 0) * 100
            AS vaccination_pct,
        count(*) FILTER (outcome = 'Óbito') AS deaths,
        count(case_id) AS total
    FROM (
        SELECT *, dense_rank() OVER (
            PARTITION BY scope, area ORDER BY notified_on DESC NULLS LAST) AS recency
        FROM scoped_cases
    )
    GROUP BY scope, area
),
scoped_months AS NOT MATERIALIZED (
    SELECT scope, area, month, count(*) AS cases,
        count(*) FILTER (sex = 'Masculino') AS male_cases,
        count(*) FILTER (sex = 'Feminino') AS female_cases,
        [{date: day.key, cases: day.value::BIGINT} FOR day IN map_entries(histogram(notified_on))]
            AS days
    FROM scoped_cases WHERE month IS NOT NULL GROUP BY scope, area, month
),
report_records AS NOT MATERIALIZED (
    SELECT indicators.scope, indicators.area,
        coalesce(days[-30:], []) AS daily_cases,
        coalesce(months[-12:], []) AS monthly_cases,
        coalesce(months, []) AS monthly_cases_all,
        coalesce(by_sex, []) AS monthly_cases_by_sex,
        struct_pack(growth_pct, mortality_pct, icu_pct, vaccination_pct, deaths, total) AS metrics
    FROM indicators LEFT JOIN (
        SELECT scope, area, list_sort(flatten(list(days))) AS days,
            list(struct_pack(month, cases) ORDER BY month) AS months,
            list(struct_pack(month, male_cases, female_cases) ORDER BY month) AS by_sex
        FROM scoped_months GROUP BY scope, area
    ) AS series
    ON indicators.scope = series.scope AND indicators.area IS NOT DISTINCT FROM series.area
),

-- Column types, of the notifications as a whole (with a null file) and of each extract.
cells AS NOT MATERIALIZED (
    SELECT NULL AS source_file, column_name, text
    FROM notifications
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row, published_at))))
    UNION ALL
    SELECT source_file, unnest(distinct_names),
        unnest([fields[list_position(names, name)] FOR name IN distinct_names])
    FROM (SELECT *, list_distinct(names) AS distinct_names FROM records)
),
filled_columns AS NOT MATERIALIZED (
    SELECT source_file, column_name, count(*) AS non_null, CASE
        WHEN NOT bool_and(
            regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        ) THEN 'string'
        WHEN bool_or(regexp_matches(text, '[.eE]') OR TRY_CAST(text AS BIGINT) IS NULL)
            THEN 'double'
        ELSE 'bigint' END AS data_type
    FROM cells
    WHERE text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    )
    GROUP BY ALL
),
extract_columns AS (
    SELECT source_file, column_name, list_position(names, column_name)::BIGINT - 1 AS position,
        coalesce(non_null, 0) AS non_null, coalesce(data_type, 'empty') AS data_type
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
    LEFT JOIN filled_columns USING (source_file, column_name)
),

-- The portal, from pages to the files to download.
tags AS (
    SELECT page_id, unnest(found) AS tag, generate_subscripts(found, 1) AS place
    FROM (
        SELECT page_id, regexp_extract_all(html, '(?is)<!--.*?(?:-->|$)'
            || '|<script\b.*?(?:</script|$)|<style\b.*?(?:</style|$)'
            || '|<[a-z](?:[^>=]|=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))*>') AS found
        FROM portal_pages
    )
),
anchors AS (
    SELECT page_id, place, replace(regexp_replace(
        [
            attribute FOR attribute IN regexp_extract_all(
                tag[3:-2], '[^\s=/]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?')
            IF regexp_matches(attribute, '(?i)^href\s*=')
        ][1],
        '(?is)^href\s*=\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3'), '&amp;', '&') AS href
    FROM tags WHERE regexp_matches(tag, '(?i)^<a[\s/]')
),
links AS (
    SELECT page_id, place, if(href LIKE 'http%', '', 'https://dados.example') || href AS url,
        string_split(url, '/')[-1] AS file_name
    FROM anchors WHERE href LIKE '%.csv'
),
download_plan AS (
    SELECT url, file_name, links, coalesce(latest.size_bytes, 0) AS remote_size,
        local_files.size_bytes AS local_size,
        CASE WHEN local_size IS NULL THEN 'new' WHEN local_size = remote_size THEN 'current'
            ELSE 'changed' END AS action
    FROM (SELECT url, file_name, count(*) AS links FROM links GROUP BY ALL)
    LEFT JOIN (
        SELECT DISTINCT ON (url) url, size_bytes FROM remote_files
        ORDER BY url, checked_at DESC, coalesce(size_bytes, 0) DESC
    ) AS latest USING (url)
    LEFT JOIN local_files USING (file_name)
),

-- The sources of the news searches.
tools AS (
    SELECT response_id, unnest(items) AS tool, generate_subscripts(items, 1) AS tool_place
    FROM (
        SELECT response_id,
            json_extract(if(json_valid(executed_tools), executed_tools, '[]'), '$[*]') AS items
        FROM news_responses
    )
),
results AS (
    SELECT response_id, tool_place, unnest(items) AS result, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(tool, '$.search_results[*]') AS items FROM tools)
),
news_sources AS (
    SELECT response_id, tool_place, place, CASE
        WHEN json_type(result, '$.url') = 'VARCHAR' AND (result ->> '$.url') <> ''
            THEN result ->> '$.url'
        WHEN json_type(result, '$.source') = 'VARCHAR' THEN result ->> '$.source'
        WHEN json_type(result) = 'OBJECT' THEN ''
        WHEN json_type(result, '$[0]') = 'VARCHAR' THEN result ->> '$[0]' END AS source
    FROM results WHERE source IS NOT NULL
)
