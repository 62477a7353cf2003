SELECT case_id, unnest(coalesce(incoming.case_values, held.case_values)), CASE
    WHEN held.case_id IS NULL THEN 'inserted'
    WHEN incoming.case_id IS NULL THEN 'kept'
    WHEN held.case_values IS DISTINCT FROM incoming.case_values THEN 'updated'
    ELSE 'unchanged' END AS action
FROM latest_rows AS incoming FULL JOIN held_cases AS held USING (case_id)
