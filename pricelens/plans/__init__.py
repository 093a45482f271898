"""Plans: whole jobs over a folder of tables (analyses, dimension refresh, fact load)."""
