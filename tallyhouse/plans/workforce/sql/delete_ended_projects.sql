SELECT project_id, project_name, budget, end_date,
       if(count(assignment_id) = 0, 'deleted', 'blocked') AS outcome,
       count(assignment_id) AS blocking_rows
FROM projects LEFT JOIN assignments USING (project_id)
WHERE end_date < DATE '2023-01-01'
GROUP BY ALL
