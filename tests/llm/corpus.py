"""Helpers for building small test corpora. All texts, including the low-quality ones, are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import Table
from hoopmart.sources.tables import literal_table

DOCUMENTS = Table(
    "documents", {"doc_id": "bigint", "text": "string", "source": "string"}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two\nWORDS ",
    "no break em\x1cseparator\x85next",
    "ÉTÉ été é ΟΔΟΣ Привет, мир. 漢字 \u3000 🙂 \x00 \ufdd0",
    "it's <|endoftext|>  <|endoftext|>\n\n 12,345.6 ...and,so.on \n",
    "x" * 5000,
    "again " * 3000,
]

# Column names that the operators use internally, which could collide with input columns.
CLASHING_NAMES = (
    "variant key columns result spans start length size rank rate lot words lines fingerprint node vector label "
    "score n_words n_removed copies target host path rule verdict others place ids"
).split()


def frame(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that must not affect the results."""
    extra_columns = [
        f"'extra' AS {name}" for name in CLASHING_NAMES if name not in table.columns
    ]
    return (
        literal_table(spark, table, rows)
        .selectExpr("*", *extra_columns, "1 AS `odd.name`")
        .repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return frame(spark, DOCUMENTS, [(*row, "web")[:3] for row in rows])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(random: Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu ra se ti vo wu né zö".split()
    return [
        (
            random.choice(["the", "of", "and"])
            if random.random() < 0.2
            else "".join(random.choices(syllables, k=length))
        )
        for length in random.choices([1, 2, 3, 4, 9], [3, 6, 6, 2, 0.3], k=count)
    ]


def prose(random: Random, count: int) -> str:
    separators = random.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    return "".join(
        word + sep
        for word, sep in zip(random_words(random, count), separators, strict=True)
    )


def junk(random: Random, count: int) -> str:
    words = random_words(random, count)
    repeated_words = [word for word in words[:3] for _ in range(count // 3)]
    return random.choice(
        [
            " | ".join(words),
            "### ".join(words),
            "!! ".join(words).upper(),
            " ".join(repeated_words),
        ]
    )


def connected_components(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(count)`` with the smallest node ID in its connected component."""
    labels = list(range(count))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
