SELECT customer_id, account_id, account_number, balance FROM bank_accounts WHERE is_active
