"""Write small hand-made tables with the corpus schemas into a folder, as a data folder."""

from topicflow.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
