SELECT project_name, p.budget, dept_name, location, count(*) AS team_size
FROM projects p JOIN departments USING (dept_id) JOIN employees USING (dept_id)
GROUP BY ALL
