WITH RECURSIVE transfers AS (
    SELECT transaction_id, from_account_id, to_account_id, epoch_us(created_at) AS tick,
           amount_kzt::DECIMAL(38, 2) AS kzt
    FROM bank_transactions
    WHERE type = 'transfer' AND status = 'completed' AND from_account_id <> to_account_id
      AND created_at IS NOT NULL
), trail AS (
    SELECT transaction_id AS origin_id, kzt AS origin_kzt, transaction_id, to_account_id, tick,
           0 AS hops
    FROM transfers WHERE kzt > 5000000
    UNION
    SELECT origin_id, origin_kzt, t.transaction_id, t.to_account_id, t.tick, hops + 1
    FROM trail JOIN transfers t ON t.from_account_id = trail.to_account_id
    WHERE t.tick - trail.tick BETWEEN 1 AND 86400000000 AND t.kzt * 10 >= origin_kzt
)
SELECT origin_id, transaction_id, min(hops) AS hops, to_account_id FROM trail GROUP BY ALL
