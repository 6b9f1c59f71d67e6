SELECT dept_id, staff.*, work.*, booked.*
FROM departments d,
LATERAL (SELECT count(*) AS employee_count, coalesce(sum(salary), 0) AS total_salaries
         FROM employees e WHERE e.dept_id = d.dept_id) staff,
LATERAL (SELECT count(*) AS project_count, coalesce(sum(p.budget), 0) AS total_budget
         FROM projects p WHERE p.dept_id = d.dept_id) work,
LATERAL (SELECT coalesce(sum(hours_worked), 0) AS total_hours,
                coalesce(sum(hours_worked) FILTER (
                    emp_id IS NOT NULL AND e.dept_id IS DISTINCT FROM p.dept_id), 0
                ) AS borrowed_hours
         FROM assignments
         JOIN projects p USING (project_id)
         LEFT JOIN employees e ON emp_id = employee_id
         WHERE p.dept_id = d.dept_id) booked
