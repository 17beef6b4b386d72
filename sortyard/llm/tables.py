"""Schemas and a reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sortyard import storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in ``data_dir`` with its ``SCHEMAS`` entry."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join_path(data_dir, f"{name}.parquet")
    )
