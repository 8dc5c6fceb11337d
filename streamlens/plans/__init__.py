"""Named jobs: each takes ``(spark, base)`` (the folder holding the input
tables) and returns the job's result as a DataFrame."""
