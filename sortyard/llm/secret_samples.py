"""Synthetic labelled strings for training a secret scanner on an unlabelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.llm.columns import uniform, sanitized_text

# Common identifier words, so the model learns identifiers even if the corpus contains none.
PROGRAMMING_WORDS = """
    access account address admin api application array async auth backup base buffer build cache
    callback check class client cloud column command config connection content context controller
    count create customer data database date debug default delete description directory docs
    download element error event exception export factory field file filter folder format function
    get group handler header host http id image index input item java job json key length library
    link list load local log manager map max message method model module name network new next null
    number object option output package page param parse path product project public query queue
    read request resource response result row schema search server service session set settings size
    source src static status string system table target test thread time type update url user utils
    value version view window with wrapper write xml zone
""".split()

_PLAIN_WORD = r"(?<![^\s(])[A-Za-z][a-z]+(?![^\s.,;:!?)])"


def generate_labelled_strings(
    docs: DataFrame, max_documents: int = 2_000, per_document: int = 32
) -> DataFrame:
    """Generate ``per_document`` rows of ``value`` and ``is_secret`` per class and sampled text.

    Non-secret values imitate identifiers and paths. They combine ``PROGRAMMING_WORDS`` with words
    drawn from anywhere in at most ``max_documents`` texts of ``docs``. Secret values are hashes
    encoded in alphabets typical of keys. Sampling is deterministic and depends only on the texts.
    """
    sample_fraction = 2 * max_documents / max(docs.count(), 1)
    texts = (
        docs.select(sanitized_text().alias("text"))
        .where(uniform("text") < sample_fraction)
        .distinct()
    )
    samples = (
        texts.orderBy(uniform("text"))
        .limit(max_documents)
        .select(
            F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0).alias("words"),
            F.xxhash64("text").alias("text_key"),
        )
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(per_document))).alias("draw"))
    )
    labelled_values = F.stack(
        F.lit(2), _random_identifier(), F.lit(False), _random_string(), F.lit(True)
    )
    return samples.select(labelled_values.alias("value", "is_secret"))


def _random_identifier() -> Column:
    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    words = [
        F.coalesce(
            F.when(
                _random_int(f"origin {i}", 2) == 0,
                _random_choice(f"word {i}", F.col("words")),
            ),
            _random_choice(f"word {i}", vocabulary),
        )
        for i in range(3)
    ]
    number = _random_choice(
        "digits",
        F.array(_random_int("n", 10), _random_int("n", 2100), _random_int("n", 10**8)),
    )
    parts = [*words, F.when(_random_int("numbered", 3) == 0, number.cast("string"))]
    capitalised = [F.initcap(part) for part in parts]
    separator = _random_choice("separator", F.lit(["", "", "_", "-", "/"]))

    def join_parts(*columns: Column) -> Column:
        return F.call_function("concat_ws", separator, *columns)

    case_styles = F.array(
        F.lower(join_parts(*parts)),
        F.upper(join_parts(*parts)),
        join_parts(*capitalised),
        join_parts(F.lower(parts[0]), *capitalised[1:]),
    )
    return _random_choice("style", case_styles)


def _random_string() -> Column:
    hexadecimal = F.sha2(F.concat_ws(" ", "text_key", "draw"), 384)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return F.left(_random_choice("alphabet", encodings), 16 + _random_int("length", 33))


def _random_int(salt: str, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, seeded by the row and ``salt``."""
    return F.pmod(F.xxhash64("text_key", "draw", F.lit(salt)), F.lit(upper_bound)).cast(
        "int"
    )


def _random_choice(salt: str, choices: Column) -> Column:
    return F.get(choices, _random_int(salt, F.greatest(F.size(choices), F.lit(1))))
