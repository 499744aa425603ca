"""Small test corpora. All texts, insults and addresses are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One TWO",
    "ÉÀ éà İı ß 中文 \U0001f600 a\u00a0b\u2003c\u0085d \0 e\u0301",
    "it's  they'll\n'd ''s   x \n\n y\u3000z\u3000 ",
    "a<|endoftext|> b  <|endoftext|><|endoftext|>'s <|endoftext",
    "same line\nsame line\r\nsame line\n\n\n \n \nsame line",
    "#*$%&|<> 12345 ½ ٣ !!!",
    "x" * 20_000,
    "a b c d e f " * 12_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "version",
    "word",
    "ids",
    "size",
    "key",
    "node",
    "stays",
    "rate",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "dri", "ul", "pe", "ga")


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    rng: Random, n_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    syllable_pool = list(syllables)
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    ids, texts = [*zip(*rows)] or ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(ids), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, then a duplicate row, an ID with two texts, and null-ID rows."""
    duplicates = [
        (900, "said twice"),
        (900, "said twice"),
        (901, "either this"),
        (901, "or that one"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        *duplicates,
        (None, "nameless"),
        (None, "said twice"),
    ]


def labels(
    spark: SparkSession, rows: Iterable[tuple], label_type: pa.DataType = pa.int32()
) -> DataFrame:
    ids, label_values = [*zip(*rows)] or ([], [])
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "label": pa.array(label_values, label_type),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
