SELECT case_id, pair[1] AS first_event, pair[2] AS second_event, pair[3] AS first_date,
    pair[4] AS second_date
FROM (
    SELECT case_id, unnest([
        ('born_on', 'onset_on', dt_nasc_date, dt_sin_pri_date),
        ('onset_on', 'notified_on', dt_sin_pri_date, notified_on),
        ('notified_on', 'entered_on', notified_on, dt_digita_date),
        ('onset_on', 'closed_on', dt_sin_pri_date, dt_evoluca_date),
        ('icu_from', 'icu_until', dt_entuti_date, dt_saiduti_date),
        ('icu_until', 'closed_on', dt_saiduti_date, dt_evoluca_date)
    ]) AS pair
    FROM first_rows
)
WHERE first_date > second_date
