WITH dated AS (
    SELECT *, date_trunc('month', assignment_date)::DATE AS month
    FROM assignments WHERE assignment_date IS NOT NULL
), grid AS (
    SELECT dept_id, unnest((SELECT list(DISTINCT month) FROM dated)) AS month FROM departments
)
SELECT dept_id, month, count(assignment_id) AS bookings, coalesce(sum(hours_worked), 0) AS hours
FROM grid LEFT JOIN (FROM dated JOIN projects USING (project_id)) USING (dept_id, month)
GROUP BY ALL
