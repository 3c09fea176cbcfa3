"""Ready-made jobs over a folder of sales source tables.

Each job takes a ``SparkSession`` and the folder holding the source
tables (``{folder}/{table}.parquet``), runs the ingestion steps it
describes in a fresh set of namespaces under the cluster's shared folder,
and returns the resulting table as a DataFrame.
"""
