"""Where rows come from: configs, JDBC dialects, Parquet folders and the lake."""
