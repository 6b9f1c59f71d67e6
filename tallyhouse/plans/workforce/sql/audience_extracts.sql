WITH named AS (
    SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_id, email FROM employees
)
SELECT 'hr' AS audience, * FROM named WHERE dept_id = 102
UNION ALL BY NAME
SELECT 'finance' AS audience, emp_id, emp_name, salary FROM named
