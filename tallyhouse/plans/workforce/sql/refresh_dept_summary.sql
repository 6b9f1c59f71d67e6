SELECT dept_id, dept_name,
       count(DISTINCT emp_id) AS total_employees, coalesce(sum(salary), 0) AS total_salaries,
       count(DISTINCT project_id) AS total_projects,
       coalesce(sum(p.budget), 0) AS total_project_budget
FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects p USING (dept_id)
GROUP BY ALL
