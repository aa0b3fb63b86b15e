"""Small test corpora. All texts, insults and chat turns in these tests are synthetic."""

import random
import string

from pyspark.sql.functions import lit

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "count",
        "node",
        "rank",
        "version",
        "content",
        "digest",
        "score",
        "row",
        "word",
    ),
    *("lines", "cut", "doc", "n_removed", "toxic", "token_ids", "component_id", "a.b"),
)


def create_corpus_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(rows, schema).coalesce(2).select("*", *extra_columns)


def words(seed, count, alphabet=string.ascii_lowercase):
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_random_text(seed, count, alphabet=string.ascii_lowercase):
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, count, alphabet))


def replace_words(text, *positions, word="changed"):
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


# Rows every operator must handle: null id, null or blank text, duplicates, Unicode and very long text.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r "),
    (-4, "Twice the Same"),
    (-4, "Twice the Same"),
    (-5, "Ünï\x00cödé\u00a0🚲 ＡΣ İ"),
    (2**63 - 1, generate_random_text("long", 40_000)),
]


def drop_null_ids(rows):
    """Drop rows with a null id, as the operators do."""
    return [row for row in rows if row[0] is not None]
