WITH fresh AS (SELECT case_id, case_values FROM latest_rows WHERE year(notified_on) = 2025)
SELECT case_id, unnest(case_values), true AS reloaded FROM fresh
UNION ALL
SELECT *, false FROM stored_cases ANTI JOIN fresh USING (case_id)
WHERE year(notified_on) IS DISTINCT FROM 2025
