WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT a.case_id AS src, b.case_id AS dst
    FROM first_rows AS a JOIN first_rows AS b USING (cs_sexo, dt_nasc_date)
    WHERE cs_sexo IN ('M', 'F') AND abs(a.notified_on - b.notified_on) <= 14
        AND (a.home_code = b.home_code OR a.care_code = b.care_code)
),
reach AS (
    SELECT case_id, case_id AS other FROM first_rows
    UNION SELECT case_id, dst FROM reach JOIN pairs ON other = src
)
SELECT case_id, min(other) AS episode_id, count(*) AS episode_cases FROM reach GROUP BY case_id
