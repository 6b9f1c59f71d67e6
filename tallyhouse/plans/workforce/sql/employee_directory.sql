-- Full Unicode case mapping turns a sharp s into two letters, which upper() here does not.
SELECT emp_id, first_name || ' ' || last_name AS full_name,
       upper(replace(full_name, 'ß', 'ss')) AS upper_name,
       length(last_name)::INT AS last_name_length,
       coalesce(e.email, 'No email provided') AS email, e.email[:3] AS email_prefix,
       salary::DECIMAL(18, 2) * 12 AS annual_salary,
       (sign(salary) * ((abs(salary::DECIMAL(18, 2) * 100)::BIGINT + 6) // 12) * 0.01
       )::DECIMAL(18, 2) AS monthly_salary,
       (salary * 0.1)::DECIMAL(18, 4) AS raise_amount,
       year(age(TIMESTAMP '2024-06-30', hire_date::TIMESTAMP))::INT AS years_with_company
FROM employees e
