"""Runnable jobs: each function takes a session and a data folder and returns a DataFrame.

A data folder holds the input tables as ``<table>.parquet``. Jobs that store
tables create a fresh lake below the session's shared checkpoint folder.
"""
