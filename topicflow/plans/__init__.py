"""Whole jobs: each reads the tables of a data folder and returns its result as a DataFrame.

Every job has the signature ``job(spark, data_dir, **params)``, with parameters defaulted.
"""
