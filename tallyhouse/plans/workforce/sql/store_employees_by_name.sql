-- Full Unicode case mapping keeps the dot of a capital dotted I, which lower() here does not.
SELECT *, lower(replace(first_name || ' ' || last_name, 'İ', 'i' || chr(775))) AS name_key
FROM employees
