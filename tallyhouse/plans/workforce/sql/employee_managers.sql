WITH named AS (SELECT emp_id, manager_id, first_name || ' ' || last_name AS name FROM employees)
SELECT e.emp_id, e.name AS employee, m.emp_id AS manager_emp_id, m.name AS manager
FROM named e LEFT JOIN named m ON m.emp_id = e.manager_id
