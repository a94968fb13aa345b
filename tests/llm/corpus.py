"""Helpers for building small synthetic text corpora."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "row key node bucket doc version ticket piece cleared result listed leaf a.b".split()


def words(seed: int, count: int) -> list[str]:
    """Sample from a vocabulary of about 1,000 synthetic words with skewed frequencies."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu hé ja ko lu mi".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, duplicates, and empty, long or unusual Unicode text."""
    return [
        (-3, None),
        (None, None),
        (None, make_text(901, 50)),
        (9000, ""),
        (9001, " \t\r\n\x0b\x0c "),
        (9002, make_text(902, 60)),
        (9002, make_text(902, 60)),
        (9002, make_text(903, 60)),
        (
            9003,
            "İ ǅ 日本語 🙂🙂 e\u0301 \u00a0 \u2003x\x00y <|endoftext|> it's  we'll\n\n end ",
        ),
        (2**62, make_text(904, 30_000)),
        (9004, "z" * 20_000),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) rows, with colliding columns."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return with_colliding_columns(
        make_df(spark, DOCUMENT_SCHEMA, full_rows).coalesce(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).first() == (
        "mine",
    ) * len(COLLIDING_COLUMNS)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
