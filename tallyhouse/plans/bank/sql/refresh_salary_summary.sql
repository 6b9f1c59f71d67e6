SELECT date_trunc('month', timezone('UTC', completed_at))::DATE AS month,
       count(CASE WHEN type = 'salary' THEN 1 END) AS salary_count,
       sum(CASE WHEN type = 'salary' THEN amount_kzt END) AS total_salary_kzt
FROM bank_transactions
GROUP BY ALL
