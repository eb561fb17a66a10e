"""Warehouse jobs: silver cleansing, gold star schema, quality checks, reports
and loads. Each job is a function of a SparkSession and a source folder that
returns a DataFrame; the DataFrame-level builders beside them take and return
DataFrames so they compose."""
