SELECT emp_id, department, salary,
       count(*) FILTER (p.status = 'Active') > 0 AS on_active_project
FROM employees
JOIN assignments ON employee_id = emp_id
LEFT JOIN projects p USING (project_id)
GROUP BY ALL
