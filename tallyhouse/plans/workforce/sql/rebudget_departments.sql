WITH staffed AS (
    SELECT d.dept_id, dept_name, budget, (sum(salary) * 1200)::HUGEINT AS thousandths,
           nullif(count(salary), 0) AS salaried
    FROM departments d LEFT JOIN employees ON department = dept_name
    GROUP BY ALL
)
SELECT dept_id, dept_name, budget AS old_budget,
       (sign(thousandths) * ((abs(thousandths) + 500 * salaried) // (1000 * salaried)))::INT
           AS new_budget
FROM staffed
