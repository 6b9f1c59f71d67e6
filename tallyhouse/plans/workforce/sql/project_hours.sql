SELECT project_name, sum(hours_worked) AS total_hours, count(DISTINCT employee_id) AS num_employees
FROM assignments JOIN projects USING (project_id)
GROUP BY ALL
HAVING total_hours > 150
