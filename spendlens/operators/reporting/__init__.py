"""KPIs, recommendations and the summary report across all analyses."""
