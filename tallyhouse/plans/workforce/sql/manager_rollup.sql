WITH RECURSIVE above AS (
    SELECT emp_id AS person, manager_id AS superior FROM employees
    UNION
    SELECT person, manager_id FROM above JOIN employees ON emp_id = superior
)
SELECT superior AS emp_id, count(*) FILTER (manager_id = superior) AS direct_reports,
       count(*) AS total_reports, coalesce(sum(salary), 0) AS total_salaries
FROM above JOIN employees e ON e.emp_id = person
WHERE person <> superior AND superior IN (SELECT m.emp_id FROM employees m)
GROUP BY superior
