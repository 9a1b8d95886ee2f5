"""Jobs over whole tables: each takes a SparkSession and the folder holding the tables."""
