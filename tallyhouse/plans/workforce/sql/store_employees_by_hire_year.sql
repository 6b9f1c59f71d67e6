SELECT year(hire_date)::INT AS hire_year, count(*) AS hired FROM employees GROUP BY ALL
