"""Ready-made jobs.  Each job takes a SparkSession and the folder holding
the input tables, and returns the result DataFrame lazily."""
