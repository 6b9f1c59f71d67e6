SELECT dept_id, dept_name,
       (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id) AS employee_count
FROM departments d
