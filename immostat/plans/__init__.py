"""Jobs and reports: operators wired to stored tables, each a function of (spark, source root)."""
