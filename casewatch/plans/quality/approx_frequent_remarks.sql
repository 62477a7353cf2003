SELECT lower(trim(observa, ' ')) AS remark, count(*) AS occurrences,
    (sum(count(*)) OVER ())::BIGINT AS total
FROM decoded WHERE observa IS NOT NULL
GROUP BY remark QUALIFY occurrences * 100 >= total
