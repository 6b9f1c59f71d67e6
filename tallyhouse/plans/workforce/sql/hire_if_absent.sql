WITH inserts AS (
    SELECT DISTINCT change_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'employees' AND action = 'INSERT'
), offered AS (
    SELECT change_id, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name
    FROM inserts WHERE doc IS NOT NULL
)
SELECT *,
       CASE WHEN EXISTS (FROM employees e
                         WHERE e.first_name = o.first_name AND e.last_name = o.last_name)
            THEN 'exists'
            WHEN EXISTS (FROM offered e
                         WHERE e.first_name = o.first_name AND e.last_name = o.last_name
                           AND e.change_id < o.change_id)
            THEN 'repeat'
            ELSE 'inserted' END AS outcome
FROM offered o
