"""Runnable jobs: each takes a SparkSession and the folder holding the raw inputs.

Reports return their result.  Loads write warehouse tables in a fresh warehouse under
the session's shared folder and return what they read back from them.  Beside a job
whose result can be stated in SQL sits that SQL (DuckDB dialect, raw inputs as views
of the same name): an independent statement of the result, used by the tests.
"""
