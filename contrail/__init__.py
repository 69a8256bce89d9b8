"""contrail: flight-delay lakehouse jobs on Apache Spark.

Raw flight rows move through bronze (append-only batches), silver (cleaned,
keyed, partitioned by year and month) and gold (delay summary and model
features); MLlib forests are trained on gold with the data version recorded,
and layout jobs keep the versioned Parquet tables compact and clustered.
"""

__version__ = "0.1.0"
