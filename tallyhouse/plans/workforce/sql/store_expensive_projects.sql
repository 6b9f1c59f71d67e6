SELECT project_id, project_name, budget FROM projects WHERE budget > 80000
