"""DataFrame operators of the campaign master: cleaning, rollups, KPIs,
scoring and data-quality checks."""
