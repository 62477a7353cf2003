SELECT stored_cases.*, dt_sin_pri_date AS onset_on, dt_evoluca_date AS outcome_on,
    dt_ut_dose_date AS last_dose_on, id_municip AS municipality,
    CASE WHEN nu_idade_n_number BETWEEN 0 AND 120 THEN CASE tp_idade_number
        WHEN 1 THEN 0 WHEN 2 THEN nu_idade_n_number // 12 WHEN 3 THEN nu_idade_n_number END
    END AS age,
    source_file
FROM stored_cases LEFT JOIN first_rows USING (case_id)
