"""End-to-end jobs.  Each takes a Spark session and the folder holding the
play-count splits and side tables, and returns its result as a DataFrame."""
