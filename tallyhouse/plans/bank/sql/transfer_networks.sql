WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_account_id, to_account_id]) AS one,
                    unnest([to_account_id, from_account_id]) AS other
    FROM bank_transactions
    WHERE type = 'transfer' AND status = 'completed' AND from_account_id <> to_account_id
), lowest (account_id, network_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM bank_accounts
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM lowest changed
    JOIN links ON one = changed.account_id
    JOIN recurring.lowest known ON known.account_id = other
    WHERE changed.network_id < known.network_id
    GROUP BY other
)
SELECT account_id, network_id, count(*) OVER network AS network_size,
       count(DISTINCT customer_id) OVER network AS customer_count
FROM lowest JOIN bank_accounts USING (account_id)
WINDOW network AS (PARTITION BY network_id)
