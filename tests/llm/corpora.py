"""Small synthetic corpora for tests."""

import os
import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.sources.literals import create_dataframe

Texts = Mapping[int, str | None]

SYLLABLES = "ka lo mi ne su ta vor wen dil pra ös ré".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count n start end spans island kept keep_id text_sha256 fingerprint component_id root "
    "digest anchor seen size shard slot value labels fold held_back score n_words p_toxic ids"
).split()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Texts | Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return create_dataframe(spark, pairs, "doc_id bigint, text string").repartition(3)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, duplicate, non-ASCII and very long texts with edge-case IDs."""
    return {
        -(2**63): None,
        -9: "",
        -8: " \t\n ",
        -7: "?!",
        -6: "Twin text",
        -5: "Twin text",
        -4: "naïve \0 ΟΔΟΣ 漢字 🙂\u00a0x",
        -3: "a" * 1500,
        2**63 - 1: generate_text(999, 60_000),
    }


def make_edge_case_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create documents from ``texts``, adding a null ID, duplicate rows and conflicting columns."""
    rows = [*texts.items(), (None, "A text without an id"), *list(texts.items())[::4]]
    return documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(None).cast("string"))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_texts(spark: SparkSession, data_dir: str, table: str = "documents") -> dict:
    """Read a table's texts into a dict keyed by the ID in its first column."""
    return {
        row[0]: row.text
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    }
