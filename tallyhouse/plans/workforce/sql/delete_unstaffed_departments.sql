WITH carried AS (SELECT department FROM employees WHERE department IS NOT NULL)
SELECT dept_id, dept_name, location, budget FROM departments WHERE dept_name NOT IN (FROM carried)
