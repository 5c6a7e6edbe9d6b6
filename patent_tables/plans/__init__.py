"""Jobs of (spark, folder) returning DataFrames."""
