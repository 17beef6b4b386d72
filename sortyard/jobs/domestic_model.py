"""Classify locations as domestic or foreign in cases the city lookup gets wrong.

Character trigrams of the place name and the text after it handle typos and unlisted towns.
Crossing the gazetteer matches for the place and its qualifier (such as a listed state) identifies
foreign places that share a name with a domestic city.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.functions.text import first_token, normalise, strip
from sortyard.operators.cities import parse_city_lines
from sortyard.operators.skew import lookup_join, repartition_evenly
from sortyard.operators.staging import Measured, stage

_N_FEATURES = 2**16
_MAX_ITERATIONS = 25
_REG_PARAM = 1e-3

# Maps each column of the city list to the kind of name it holds.
_NAME_KIND_BY_COLUMN = {
    "city_key": "city",
    "city_alias": "city",
    "state_code": "state",
    "state_name": "state",
}


@dataclass(frozen=True)
class DomesticModel:
    """A logistic regression model and the gazetteer used to build its features."""

    regression: LogisticRegressionModel
    names: Measured

    @classmethod
    def train(
        cls, labels: DataFrame, city_lines: DataFrame, path: str
    ) -> "DomesticModel":
        """Train on ``labels`` (location, is_domestic) and save to a new directory at ``path``."""
        gazetteer = stage(_build_gazetteer(city_lines))
        weighted_labels = (
            labels.where(F.isnotnull("is_domestic"))
            .groupBy("location", F.col("is_domestic").cast("double").alias("label"))
            .agg(F.count("*").cast("double").alias("weight"))
        )
        # One low-weight example per class keeps the fit well defined if a class has no examples.
        prior = labels.sparkSession.range(2, numPartitions=1).selectExpr(
            "''", "id", "1e-6"
        )
        examples = _with_features(
            repartition_evenly(weighted_labels.union(prior)), gazetteer
        )
        estimator = LogisticRegression(
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
            regParam=_REG_PARAM,
            standardization=False,
        )
        estimator.fit(stage(examples.drop("location")).rows).save(
            storage.join_path(path, "regression")
        )
        gazetteer.rows.write.parquet(storage.join_path(path, "names"))
        # Reload the model: a freshly fitted one serialises its training summary into every task.
        return cls.load(labels.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DomesticModel":
        """Load a model saved by :meth:`train`."""
        regression = LogisticRegressionModel.load(storage.join_path(path, "regression"))
        return cls(
            regression, stage(spark.read.parquet(storage.join_path(path, "names")))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``location`` is domestic, and ``predicted``."""
        scored = self.regression.transform(_with_features(df, self.names))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        ).withColumn("predicted", F.col("score") >= 0.5)


def _build_gazetteer(city_lines: DataFrame) -> DataFrame:
    name_structs = [
        F.struct(F.col(column).alias("name"), F.lit(kind).alias("kind"))
        for column, kind in _NAME_KIND_BY_COLUMN.items()
    ]
    return (
        parse_city_lines(city_lines)
        .select(F.inline(F.array(*name_structs)))
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.concat_ws("+", F.sort_array(F.collect_set("kind"))).alias("kind"))
    )


def _with_features(df: DataFrame, gazetteer: Measured) -> DataFrame:
    text = F.col("_text")
    parts = {
        "_place": first_token(text),
        "_qualifier": strip(F.split_part(text, F.lit(","), F.lit(2))),
        "_last_word": F.substring_index(F.translate(text, ",\t\n", "   "), " ", -1),
    }
    enriched = df.withColumn("_text", normalise(F.coalesce("location", F.lit(""))))
    enriched = enriched.withColumns(parts)
    for part in parts:
        lookup = gazetteer.select(
            F.col("name").alias(part), F.col("kind").alias(f"{part}_kind")
        )
        enriched = lookup_join(enriched, lookup, [part])
    kind_terms = [
        F.concat(
            F.lit(part), F.coalesce(f"{part}_kind", (F.col(part) == "").cast("string"))
        )
        for part in parts
    ]
    after_comma = F.substr(text, F.length(F.substring_index(text, ",", 1)) + 2)
    terms = F.concat(
        F.array(
            *kind_terms, F.concat(*kind_terms[:2]), F.concat(*kind_terms), "_place"
        ),
        _tagged_trigrams(F.col("_place"), "place"),
        _tagged_trigrams(after_comma, "rest"),
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(
        enriched.select(*df.columns, terms.alias("_terms"))
    ).drop("_terms")


def _tagged_trigrams(text: Column, tag: str) -> Column:
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    trigrams = F.regexp_extract_all(padded, F.lit("(?s)(?=(...))"), 1)
    return F.transform(trigrams, lambda trigram: F.concat(F.lit(tag), trigram))
