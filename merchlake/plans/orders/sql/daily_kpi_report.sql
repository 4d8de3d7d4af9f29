-- Daily figures over all partners.
-- uses: daily_kpi_by_scope
SELECT * EXCLUDE (scope) FROM daily_kpi_by_scope WHERE scope = 'all'
