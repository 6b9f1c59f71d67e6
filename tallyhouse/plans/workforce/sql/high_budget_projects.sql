SELECT project_id, project_name, p.budget, dept_name,
       TIMESTAMPTZ '2024-06-30 23:59:59+00' AS created_date,
       if(p.budget > 150000, 'critical review required',
          if(p.budget > 100000, 'management approval needed', 'standard process'))
           AS approval_status
FROM projects p JOIN departments USING (dept_id)
WHERE p.budget > 75000
