-- Full Unicode case mapping keeps the dot of a capital dotted I, which lower() here does not.
SELECT customer_id, email, lower(replace(email, 'İ', 'i' || chr(775))) AS email_key,
       count(email_key) OVER (PARTITION BY email_key) AS matches
FROM bank_customers
