"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  One\ttwo\r\n\nthree  ",
    "no\xa0break spaces\x85stay\x1cinside",
    "Éé ß İ 漢字かな 😀😀 \x00 ▁mark",
    "12 345 !!! #*$%&|<>",
    "it's <|endoftext|> <s> we'll",
    "a a a a",
    "x" * 3000,
]

# Column names that the operators use internally, plus some that need special quoting.
CLASHING_NAMES = """
    words body lines counts failed i value bin row rows key label target block pool content groups
    seed position matches details details_id kept component_id score language draw a.b a`b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate English-like text that passes the quality rules."""
    rng = random.Random(seed)
    fragments = "ther ing tion an ble ly ment ough sh er ow igh ness ed wh ck".split()
    words = ["".join(rng.choices(fragments, k=3)) for _ in range(num_words)]
    words[::4] = rng.choices(["the", "of", "and", "with", "that"], k=len(words[::4]))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(rows)).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def run_as_stream(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], work_dir: Path
) -> list:
    """Stream documents through an operator, one file per micro-batch, and collect the output."""
    spark = docs.sparkSession
    landing_dir = str(work_dir / "landing")
    output_dir = str(work_dir / "output")
    docs.write.parquet(landing_dir)
    stream_df = (
        spark.readStream.schema(docs.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )
    writer = operator(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        output_dir, "parquet", checkpointLocation=str(work_dir / "progress")
    ).awaitTermination()
    return collect_sorted_by_id(spark.read.parquet(output_dir))


def read_column_by_id(data_dir: str, table: str, column_name: str) -> dict:
    """Read one column of a table into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name], strict=True))
