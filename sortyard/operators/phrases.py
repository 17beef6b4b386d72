"""Dictionary-based phrase matching on word boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured


def find_longest_match(texts_df: DataFrame, id_col: str, names: Measured) -> DataFrame:
    """Return the longest (then leftmost) ``name`` and its ``position`` for each matching ``text``.

    A match must not be adjacent to a letter or digit. Texts are split after each non-alphanumeric
    character, so every match is an n-gram of whole tokens. N-grams with the same token count as
    some name are looked up with an equi-join, so the cost is linear in the text length.
    """
    names = names.where(F.col("name") != "")
    ngram_sizes = names.rows.agg(F.collect_set(F.size(_tokenize("name")))).first()[0]
    ngrams_df = (
        texts_df.select(id_col, _tokenize("text").alias("pieces"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("pieces"))))
        .withColumn("run_length", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .where(F.col("start") + F.col("run_length") <= F.size("pieces") + 1)
        .withColumn("run", F.array_join(F.slice("pieces", "start", "run_length"), ""))
        .select(id_col, "start", F.left("run", F.length("run") - 1).alias("name"))
    )
    best_match_df = (
        lookup_join(ngrams_df, names, ["name"], "left_semi")
        .groupBy(id_col)
        .agg(F.min(F.struct(-F.length("name"), "start", "name")).alias("best"))
    )
    prefix = F.array_join(F.slice(_tokenize("text"), 1, F.col("best.start") - 1), "")
    return best_match_df.join(texts_df, id_col).select(
        id_col, "best.name", (F.length(prefix) + 1).alias("position")
    )


def _tokenize(column: str) -> Column:
    """Split text into tokens that each end with one separator, appending a space to end the last."""
    token_pattern = r"[\p{L}\p{Nd}]*+[^\p{L}\p{Nd}]"
    return F.regexp_extract_all(F.concat(column, F.lit(" ")), F.lit(token_pattern), 0)
