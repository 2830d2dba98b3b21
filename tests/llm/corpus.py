"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.session import create_local_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "É ß İ 😀 é \x00 </s> x",
    "a\n\n\nb\r\n",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with the long-tailed word frequencies of natural language."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "w" + "".join(string.ascii_lowercase[int(digit)] for digit in str(rank))
        for rank in ranks
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing A-Z first."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None] = (), rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a DataFrame from ``texts``, with IDs starting at 0, plus explicit (doc_id, text) ``rows``."""
    return create_local_dataframe(
        spark, [*enumerate(texts), *rows], "doc_id long, text string"
    )


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with internal and output columns, plus one that needs quoting."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("_row", "text_hash", "count", "a.b `c`", *column_names)
        }
    )


def collect_sorted_records(
    table: DataFrame | pa.Table, *sort_columns: str
) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_columns`` with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python, pandas or Arrow operators."""
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
