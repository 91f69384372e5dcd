"""Business pipelines: fact tables, rollups, runs, checks and reports."""
