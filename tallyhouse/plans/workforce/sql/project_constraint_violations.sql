WITH tested AS (
    SELECT project_id, unnest([
        {rule: 'project_name_required', sqlstate: '23502', broken: project_name IS NULL},
        ('project_name_length', '22001', length(project_name) > 100),
        ('status_length', '22001', length(status) > 20),
        ('budget_positive', '23514', budget <= 0),
        ('status_allowed', '23514', status NOT IN ('Active', 'Completed', 'On hold')),
        ('ends_after_start', '23514', end_date <= start_date),
        ('unique_name_in_department', '23505', EXISTS (
            FROM projects older
            WHERE older.dept_id = p.dept_id AND older.project_name = p.project_name
              AND older.project_id < p.project_id)),
        ('department_exists', '23503',
            dept_id IS NOT NULL AND dept_id NOT IN (SELECT d.dept_id FROM departments d))
    ], recursive := true)
    FROM projects p
)
SELECT project_id, rule, sqlstate FROM tested WHERE broken
