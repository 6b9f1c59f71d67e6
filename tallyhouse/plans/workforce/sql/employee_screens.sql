SELECT 'recent_hire' AS screen, emp_id FROM employees WHERE hire_date > DATE '2020-01-01'
UNION ALL
SELECT 'hired_2020', emp_id FROM employees WHERE year(hire_date) = 2020
UNION ALL
SELECT 'mid_salary', emp_id FROM employees WHERE salary >= 60000 AND salary <= 70000
UNION ALL
SELECT 'name_s_or_j', emp_id FROM employees WHERE last_name[1] IN ('S', 'J')
UNION ALL
SELECT 'managed_it', emp_id FROM employees WHERE department = 'IT' AND manager_id IS NOT NULL
UNION ALL
SELECT 'dept_101_above_52000', emp_id FROM employees WHERE dept_id = 101 AND salary > 52000
