"""Jobs built from the operators; each query is a function of (spark, tables_dir)."""
