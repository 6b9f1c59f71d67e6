SELECT dept_id, dept_name, location, project_id, project_name, p.budget
FROM departments FULL JOIN projects p USING (dept_id)
