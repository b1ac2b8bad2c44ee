"""Small synthetic corpora and reference implementations for checking test results."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitcurve.llm.tables import SCHEMAS
from hitcurve.sources.tables import local_table

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  spaces  around and   between \n\n lines \n",
    "no break and em   space 　 x \u0085 y   z",
    "nul\x00 and \x1c\x1f controls \x7f here",
    "ΟΔΟΣ İstanbul ǅ ß é ́a Ａ１ ½ 東京 🙂 👩‍👩‍👧 Ᲊ Ɤ ạ࢘ ՘x ￿",
    "it's I'M they'll 'd 12345 3.14 a--b ...",
    "<|endoftext|>",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|><|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> ▁ x▁ y",
    "a" * 20_001,
    "abc" * 3000 + " " + "." * 999,
)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``."""
    return local_table(spark, rows, schema).repartition(3)


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Sample ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` of them replaced at random."""
    words = list(words)
    for i in rng.sample(range(len(words)), n_replacements):
        (words[i],) = random_words(rng, 1)
    return words


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: Sequence[str], size: int = 5) -> frozenset[tuple[str, ...]]:
    """Return the distinct shingles of ``size`` words. Shorter non-empty input yields a single shingle."""
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, ddl in (
        SCHEMAS | {"embeddings": "vec_id bigint, embedding array<float>"}
    ).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
