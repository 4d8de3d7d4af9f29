"""Sales jobs: the daily order mart, its KPI reports, and order audits and analyses."""
