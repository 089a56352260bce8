"""Job metrics, the dashboard series and the daily health report."""
