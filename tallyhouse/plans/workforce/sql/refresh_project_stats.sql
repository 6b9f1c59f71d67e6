SELECT project_name, p.budget, dept_name, count(*) AS count_employees
FROM projects p JOIN departments USING (dept_id) JOIN employees USING (dept_id)
GROUP BY ALL
