"""End-to-end plans: catalogs, and jobs that run over a folder of tables."""
