"""End-to-end jobs: each takes a SparkSession and a folder of parquet tables.

Jobs that have side outputs write them below a fresh folder of
``sandflow.session.run_dir`` and return their main result as a DataFrame.
"""
