"""Predefined queries, each running one operator over a full table in a data directory.

Queries whose operator outputs text or token ids return a hash of that output, so that two runs or
two copies of a corpus can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.llm.language_id import fit_language_model
from sortyard.llm.mixing import Mix, round_robin_weights, word_count
from sortyard.llm.near_duplicates import find_near_duplicate_groups
from sortyard.llm.quality_model import CLEAN, fit_quality_model, grades_from_labels
from sortyard.llm.quality_rules import check_quality
from sortyard.llm.repeated_passages import remove_repeated_passages
from sortyard.llm.secret_samples import generate_labelled_strings
from sortyard.llm.sequence_packing import pack_sequences
from sortyard.llm.similar_embeddings import find_similar_embedding_groups
from sortyard.llm.tables import read_table
from sortyard.llm.token_files import read_token_files, write_token_files
from sortyard.llm.tokenizing import Vocabulary, vocabulary_path


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and group at a cosine similarity of at least 0.95."""
    return find_similar_embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    vocabulary = Vocabulary.load(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    chunks_df = pack_sequences(
        read_table(spark, data_dir, "documents"), vocabulary, capacity=1024
    )
    return chunks_df.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words and hash each document's remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    predictions_df = fit_language_model(docs.where("NOT held_out")).identify(docs)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 junk, 1 toxic, 2 clean) and probability of being clean."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(
        docs, grades_from_labels(read_table(spark, data_dir, "labels"))
    )
    return model.grade(docs, least_grade=CLEAN).drop("text")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files in a scratch directory and read them back."""
    vocabulary = Vocabulary.load(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)
    output_dir = storage.create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    copies_df = Mix.plan(docs, round_robin_weights(1, 2, 3)).with_copies(docs)
    return copies_df.withColumn("size", word_count()).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return check_quality(read_table(spark, data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _ids_crc32() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
