"""Plans: the model built from a feed, the jobs over it, and one callable per query taking (spark, tables_dir)."""
