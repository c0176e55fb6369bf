"""DataFrames for the four dashboard pages: overview, heat map, trends and regions."""
