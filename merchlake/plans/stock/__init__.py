"""Stock jobs: three ledger methods, reconciliation checks, shortages and valuation."""
