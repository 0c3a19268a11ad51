"""Registered jobs: each takes a session and the folder holding the input
tables and returns its result as a DataFrame. SQL constants beside a job state
the same result in plain SQL over tables registered under their own names;
the test suite runs them with DuckDB and compares."""
