-- Chain balances per stock and UTC day.
-- uses: chain_balances_by_zone
SELECT * EXCLUDE (shift) FROM chain_balances_by_zone WHERE shift = 0
