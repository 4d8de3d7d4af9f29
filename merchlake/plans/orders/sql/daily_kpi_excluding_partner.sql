-- Daily figures without partner 6.
-- uses: daily_kpi_by_scope
SELECT * EXCLUDE (scope) FROM daily_kpi_by_scope WHERE scope = 'others'
