WITH members AS (
    SELECT 'well_paid_or_recent' AS cohort, emp_id
    FROM (SELECT emp_id FROM employees WHERE salary > 65000
          UNION SELECT emp_id FROM employees WHERE hire_date > DATE '2020-01-01')
    UNION ALL
    SELECT 'well_paid_it', emp_id
    FROM (SELECT emp_id FROM employees WHERE salary > 65000
          INTERSECT SELECT emp_id FROM employees WHERE department = 'IT')
    UNION ALL
    SELECT 'never_assigned', emp_id
    FROM (SELECT emp_id FROM employees EXCEPT SELECT employee_id FROM assignments)
)
SELECT cohort, emp_id, first_name || ' ' || last_name AS full_name, salary
FROM members JOIN employees USING (emp_id)
