SELECT emp_id, salary, if(location = 'Building A', dept_name, NULL) AS dept_name,
       coalesce(location = 'Building A', false) AS in_building
FROM employees LEFT JOIN departments USING (dept_id)
