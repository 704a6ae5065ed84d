"""Jobs over the landed tables: each takes a Spark session and the folder holding the tables."""
