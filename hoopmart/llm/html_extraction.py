"""Extract the main text from web pages using a tree-structured model over each page's HTML elements."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.page_tree import Node, extract_node_features, parse_page
from hoopmart.llm.texts import split_batches
from hoopmart.llm.tree_model import Forest, Tree, TreeModel
from hoopmart.operators.sampling import bounded_sample
from hoopmart.runtime import materialize_as_table

MAX_TRAINING_PAGES = 1500
MIN_MARGINAL = 0.05


def fit_extractor(
    labelled_pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train on pages whose ``html`` marks main content with ``data-main="1"`` and exclusions within it with ``"0"``.

    At most ``max_pages`` pages are sampled by hash. They are parsed on the executors, and only their trees are
    collected for training. With no training pages, the model is uninformative and keeps all text.
    """

    @F.arrow_udf("string")
    def serialize_trees(pages: pa.Array) -> pa.Array:
        labelled_trees = (
            [*_build_tree(nodes), [node.is_main for node in nodes]]
            for nodes in _parse_pages(pages)
        )
        return pa.array(map(json.dumps, labelled_trees), pa.string())

    pages_df = materialize_as_table(
        labelled_pages_df.selectExpr("binary(html) AS html")
    ).filter("html IS NOT NULL")
    sample_df = bounded_sample(pages_df, "html", max_pages).select(
        serialize_trees("html")
    )
    trees, labels = [], []
    for (tree_json,) in sorted(sample_df.collect()):
        parents, depths, features, is_main = json.loads(tree_json)
        trees.append(Tree(parents, depths, list(map(_as_tuples, features))))
        labels += is_main
    return TreeModel.fit(Forest(trees), np.array(labels, np.int64))


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace the ``text`` column with the main content extracted from each row's full ``html``.

    Most pages contain an article, so a block is kept if its content probability is at least half the page's
    maximum and at least ``MIN_MARGINAL``. Character references are decoded, whitespace within a block is
    collapsed, and blocks are trimmed and joined with newlines in document order. Scripts, styles, form
    controls and hidden elements are ignored. A null or empty page yields an empty string. Rows, including
    duplicates, are processed independently without a shuffle.
    """

    @F.arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        texts = []
        for batch in split_batches([pa.record_batch({"html": pages})], "html"):
            parsed_pages = list(_parse_pages(batch["html"]))
            marginals = model.content_marginals(Forest(map(_build_tree, parsed_pages)))
            marginals_by_page = np.split(
                marginals,
                np.cumsum([len(nodes) for nodes in parsed_pages[:-1]], dtype=np.int64),
            )
            texts.append(
                pa.array(
                    map(_select_main_text, parsed_pages, marginals_by_page), pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return pages_df.withColumn(
        "text", extract_text(F.expr("binary(coalesce(html, ''))"))
    )


def _parse_pages(pages: pa.Array) -> Iterator[list[Node]]:
    return (parse_page(page.as_py().decode(errors="replace")) for page in pages)


def _build_tree(nodes: list[Node]) -> Tree:
    return Tree(
        [node.parent for node in nodes],
        [node.depth for node in nodes],
        extract_node_features(nodes),
    )


def _select_main_text(nodes: list[Node], marginals: np.ndarray) -> str:
    blocks = [
        (node.text, probability)
        for node, probability in zip(nodes, marginals.tolist(), strict=True)
        if node.text
    ]
    threshold = max([MIN_MARGINAL, *(probability / 2 for _, probability in blocks)])
    return "\n".join(text for text, probability in blocks if probability >= threshold)


def _as_tuples(value: object) -> object:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value
