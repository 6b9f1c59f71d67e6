SELECT e.emp_id, e.department, e.salary
FROM employees e
SEMI JOIN (FROM employees WHERE department = 'Sales') seller ON e.salary > seller.salary
