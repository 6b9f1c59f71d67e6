SELECT dept_id, dept_name, emp_id, salary, project_id, p.budget
FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects p USING (dept_id)
