"""Built-in analyses. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Analyses that also write files, tables or models take an ``output`` directory, where a rerun
overwrites or resumes them. If omitted, they use scratch storage that lasts until the application
exits.
"""
