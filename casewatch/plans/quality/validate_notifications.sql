SELECT source_file, source_row, finding[1] AS field, finding[2] AS problem, finding[3] AS raw_value
FROM (
    SELECT source_file, source_row, unnest([
        ('nu_notific', 'bad_key', raw.nu_notific, case_id IS NULL),
        ('dt_notific', 'bad_date', raw.dt_notific, notified_on IS NULL),
        ('cs_sexo', 'unknown_code', raw.cs_sexo, sex IS NULL),
        ('evolucao', 'unknown_code', raw.evolucao, outcome IS NULL),
        ('classi_fin', 'unknown_code', raw.classi_fin, classification IS NULL),
        ('uti', 'unknown_code', raw.uti, icu IS NULL),
        ('vacina_cov', 'unknown_code', raw.vacina_cov, covid_vaccinated IS NULL),
        ('vacina', 'unknown_code', raw.vacina, flu_vaccinated IS NULL),
        ('dt_saiduti', 'negative_stay', raw.dt_saiduti, stay < 0)
    ]) AS finding
    FROM decoded JOIN notifications AS raw USING (source_file, source_row)
)
WHERE finding[4]
