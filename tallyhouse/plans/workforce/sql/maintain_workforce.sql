WITH regraded AS (
    SELECT emp_id, first_name, round(salary::DECIMAL(30, 2) * 1.1, 2) AS pay,
           hire_date < DATE '2020-01-01' AS veteran,
           if(pay > 60000 AND veteran, 'Senior', status) AS standing,
           CASE WHEN standing = 'Inactive' THEN 'General'
                WHEN pay > 80000 THEN 'Management'
                WHEN pay >= 50000 THEN 'Senior'
                ELSE 'Junior' END AS band
    FROM employees
), factors AS (
    SELECT band, if(sum(pay) * 1.2 >= 100000.5 * count(pay), 1.1, 1.05) AS factor
    FROM regraded WHERE band IN (SELECT dept_name FROM departments) GROUP BY band
)
SELECT emp_id,
       CASE WHEN standing = 'Terminated' OR pay IS NULL OR veteran THEN 'deleted'
            WHEN standing = 'Inactive' THEN 'archived'
            ELSE 'kept' END AS fate,
       band AS department,
       if(fate = 'deleted', pay,
          round(round(pay * coalesce(factor, 1.0), 2) * if(first_name ^@ 'Emp', 1.1, 1.0), 2)
       )::DECIMAL(18, 2) AS salary,
       standing AS status
FROM regraded LEFT JOIN factors USING (band)
