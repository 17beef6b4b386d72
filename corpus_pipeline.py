"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the previous stage's output and the data directory, and its result is written to
Parquet before the next starts. Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.llm.mixing import Mix, round_robin_weights
from sortyard.llm.near_duplicates import drop_near_duplicates
from sortyard.llm.quality_model import CLEAN, fit_quality_model, grades_from_labels
from sortyard.llm.secret_samples import generate_labelled_strings
from sortyard.llm.secret_scan import SecretScanner
from sortyard.llm.sequence_packing import pack_sequences
from sortyard.llm.tables import read_table
from sortyard.llm.tokenizing import Vocabulary, vocabulary_path


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that a model trained on ``labels`` classifies as clean, not junk or toxic.

    Rows with null or blank text are dropped. If no document is labelled, all other rows are kept.
    Duplicate rows get the same result, and all columns pass through.
    """
    model = fit_quality_model(
        docs, grades_from_labels(read_table(spark, sf_dir, "labels"))
    )
    graded_df = model.grade(
        docs.select("text", F.struct("*").alias("row")), least_grade=CLEAN
    )
    return graded_df.where("kept").select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping each group's lowest id.

    Rows with no words or no id are never treated as duplicates. All columns pass through.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping every row.

    Null text stays null and has a null length. Other columns pass through.
    """
    redacted_df = SecretScanner.fit(generate_labelled_strings(docs)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count, with round-robin source weights 1, 2, 3 (null last).

    Each row is emitted unchanged, up to three times. A source with no words yields no rows.
    """
    return Mix.plan(docs, round_robin_weights(1, 2, 3)).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens; return the chunks and their token ids.

    Every row is packed, including each duplicate. Null or empty text becomes a single end token.
    """
    vocabulary = Vocabulary.load(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return pack_sequences(docs, vocabulary, capacity=1024)


STAGES = [
    ("quality_classifier", keep_clean),
    ("minhash_near_dedup", keep_first_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to a subdirectory of ``output_dir`` named after it. ``output_dir`` defaults to
    a scratch directory. Empty input produces an empty result.
    """
    output_dir = output_dir or storage.create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        path = storage.join_path(output_dir, stage_name)
        with storage.scratch_scope():
            result_df = transform(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.data, arguments.output)
