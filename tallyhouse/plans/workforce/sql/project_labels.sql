SELECT project_id,
       if(budget > 150000, 'Large', if(budget >= 100000, 'Medium', 'Small')) AS budget_category,
       concat('Project: ', project_name, ' - Budget: $', budget, ' - Status: ', status)
           AS project_info,
       row_number() OVER (ORDER BY budget NULLS FIRST, project_id) AS position
FROM projects
