"""Small test corpora. All texts, languages, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.inputs import make_df

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "variant",
        "bytes",
        "start",
        "count",
        "node",
        "root",
        "digest",
        "group",
        "pattern",
    ),
    *("part", "share", "row", "word", "list", "shard", "action", "a.b", "with space"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "1 2 3 !!",
    "x",
    "\x00",
    "Größe ÉTÉ 𝒜 日本語\u00a0\u2003",
]

SYLLABLES = {
    "aa": ("ka", "to", "mi", "ra", "su", "ne", "lo", "pi"),
    "bb": ("sch", "ein", "ung", "ter", "ü", "ach", "ne", "lo"),
    "cc": ("ло", "ни", "ка", "ств", "пре", "ом"),
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and any columns in `extra_ddl`."""
    return make_df(
        spark, list(rows), f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns with conflicting names, each holding its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
