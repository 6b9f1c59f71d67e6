WITH paired AS (
    SELECT dept_id, dept_name, location, count(emp_id) AS heads, count(salary) AS salaried,
           (sum(salary) * 100)::HUGEINT AS salary_cents,
           coalesce(sum(p.budget), 0) AS budgets, (budgets * 100)::HUGEINT AS budget_cents
    FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects p USING (dept_id)
    GROUP BY dept_id, dept_name, location
)
SELECT dept_id, dept_name, location, heads AS employee_count,
       ((sign(salary_cents) * ((2 * abs(salary_cents) + salaried) // (2 * salaried)))::BIGINT * 0.01
       )::DECIMAL(18, 2) AS avg_salary,
       budgets AS total_project_budget,
       (sign(budget_cents) * ((abs(budget_cents) + 50 * heads) // nullif(100 * heads, 0))
       )::DECIMAL(38, 0) AS budget_per_employee
FROM paired
