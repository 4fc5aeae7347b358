"""Jobs: each takes a Spark session and input paths (or a data folder) and returns its report."""
