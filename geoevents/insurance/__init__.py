"""Site risk, hazard recurrence and outbreak analysis for insurance and construction."""
