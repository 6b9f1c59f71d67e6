SELECT emp_id, 'name_required' AS rule, '23502' AS sqlstate
FROM employees WHERE first_name IS NULL OR last_name IS NULL
UNION ALL
SELECT emp_id, 'age_range', '23514' FROM employees WHERE age < 18 OR age > 65
UNION ALL
SELECT emp_id, 'salary_positive', '23514' FROM employees WHERE salary <= 0
UNION ALL
SELECT emp_id, 'unique_email', '23505'
FROM employees e SEMI JOIN employees older ON older.email = e.email AND older.emp_id < e.emp_id
UNION ALL
SELECT emp_id, 'unique_phone', '23505'
FROM employees e SEMI JOIN employees older ON older.phone = e.phone AND older.emp_id < e.emp_id
UNION ALL
SELECT emp_id, 'department_exists', '23503'
FROM employees ANTI JOIN departments USING (dept_id) WHERE dept_id IS NOT NULL
