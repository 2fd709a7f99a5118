import html
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from hoopmart.llm.html_extraction import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    fit_extractor,
)
from hoopmart.llm.page_layouts import PageGenerator, generate_labelled_pages
from hoopmart.llm.page_tree import extract_node_features, parse_page
from hoopmart.llm.queries import main_texts, read_table
from hoopmart.llm.tree_model import Forest, Tree
from hoopmart.model import Table
from tests.comparing import collect_tuples
from tests.llm.corpus import frame

PAGES = Table("pages", {"page_id": "bigint", "html": "string"})

# All pages are synthetic.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields had become a lake with hedges in it."
SECOND_PARAGRAPH = "Nobody in the village could remember the water standing so high, although everybody claimed to."
READER_COMMENT = (
    "I have lived beside that river for forty years, and I say that this report gets it all quite wrong. "
    * 2
)
STORY = f"<h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"The flood\n{FIRST_PARAGRAPH}\nOh.\n{SECOND_PARAGRAPH}"
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>Sport</a></ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1>{NAV_LINKS}</header><main><article>{STORY}</article></main>"
    f"<aside><p>{READER_COMMENT}</p></aside><form><label>Your name</label><input></form><footer>Since 1900</footer>",
    "named": f"<div id=top>{NAV_LINKS}</div><div class=cookie-bar>We use cookies here.</div><div class=wrap>"
    f"<div class=postBody>{STORY}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div><div id=footer>Since 1900</div>",
    "nameless": f"<div>{NAV_LINKS}</div><div>{STORY}</div><div><h3>More</h3>{NAV_LINKS}</div><div>Since 1900</div>",
    "table": f"<table><tr><td>{NAV_LINKS}</td><td>{STORY}</td></tr></table><div>Since 1900</div>",
    "unwrapped": f"<nav>{NAV_LINKS}</nav>{STORY}<footer>Since 1900</footer>",
    "alone": STORY,
    "long comments": f"<article>{STORY}</article><section id=comments><h2>Comments</h2>"
    + f"<article class=comment><p>{READER_COMMENT}</p></article>" * 5,
    "nameless comments": f"<div>{NAV_LINKS}</div><div>{STORY}</div><div><h3>Replies</h3>"
    + f"<div><b>Reader</b><p>{READER_COMMENT}</p></div>" * 3,
    "inserts": f"<article><header><h1>The flood</h1></header><p>{FIRST_PARAGRAPH}<div class=advert>Buy boots</div><p>Oh."
    f"<aside>Read on</aside><p>{SECOND_PARAGRAPH}<div class=share><a href=/s>Share</a></div><footer>Filed here</footer>"
    f"<div class=comments><p>{READER_COMMENT}</p></div></article>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(spark, MAX_TRAINING_PAGES))


def extract(spark, model, rows) -> list[tuple]:
    return collect_tuples(
        extract_main_text(frame(spark, PAGES, rows), model).select("page_id", "text")
    )


def test_message_passing_matches_brute_force_marginals():
    parents = [-1, 0, 0, 1, 1, 3]
    depths = [0, 1, 1, 2, 2, 3]
    potentials = np.random.default_rng(0).normal(0, 2, (6, 2, 2))
    expected = np.zeros((6, 2, 2))
    for states in product((0, 1), repeat=6):
        indices = np.arange(6), np.array([*states, 0])[parents], np.array(states)
        expected[indices] += np.exp(potentials[indices].sum())
    forest = Forest([Tree(parents, depths, [("any",)] * 6)] * 2)
    assert forest.pair_marginals(np.concatenate([-potentials, potentials]))[
        6:
    ] == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\tb&nbsp;&amp;lt; &#x41;&copy; </p><p></p>", ["a b &lt; A©"]),
        (
            "<p>un<b>break</i>able<br>next<p>open<div>after",
            ["unbreakable", "next", "open", "after"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title=">">a',
            ["a"],
        ),
        (
            "a<span hidden>b<p>c</p></span><button>d</button><select><option>e</select>f",
            ["af"],
        ),
        (
            "<div style='display: none'><p>a<p>b</div><ul><li>c<li>d</ul>e",
            ["c", "d", "e"],
        ),
        (
            "<p>a <x-icon>b</x-icon> <math><mi>c</mi></math><a href=/><p>d</p></a>",
            ["a b c", "d"],
        ),
        ("<![if x]><![odd]>1 < 2</div></p>3", ["1 < 2", "3"]),
        pytest.param(
            f"&#{'9' * 5000};&#xD800;",
            ["\N{REPLACEMENT CHARACTER}" * 2],
            id="impossible references",
        ),
    ],
)
def test_parses_text_blocks_from_malformed_and_unusual_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_fuzzed_html_always_parses_to_valid_tree():
    tags = "p li td tr div a b span button svg script h1 br body table".split()
    fragments = [
        fmt.format(tag)
        for tag in tags
        for fmt in ("<{}>", "</{}>", "<{}/>", "<{} hidden>", "<{} href=/")
    ]
    rng = Random(0)
    for _ in range(3000):
        nodes = parse_page(
            "".join(
                rng.choices(
                    [*fragments, *["text "] * 20, "<!--", "<![", "&#", "<?", '"'], k=30
                )
            )
        )
        assert len(extract_node_features(nodes)) == len(nodes) and all(
            node.parent < i for i, node in enumerate(nodes)
        )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    texts = dict(extract(spark, model, enumerate(LAYOUTS.values())))
    assert {
        name: texts[page_id]
        for page_id, name in enumerate(LAYOUTS)
        if texts[page_id] != TEXT
    } == {}


def test_handles_missing_heading_and_boilerplate_only_page(spark, model):
    no_heading = f"<div>{NAV_LINKS}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Since 1900 <a href=/>Contact</a></div>"
    boilerplate_only = f"<nav>{NAV_LINKS}</nav><div class=ad>{READER_COMMENT}</div><article></article><footer>{FIRST_PARAGRAPH}</footer>"
    assert sorted(extract(spark, model, enumerate([no_heading, boilerplate_only]))) == [
        (0, f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"),
        (1, ""),
    ]


def test_generalizes_to_unseen_layouts(spark, model):
    pages = [PageGenerator(seed).page() for seed in range(10_000, 10_300)]
    expected = [
        "\n".join(node.text for node in parse_page(page) if node.text and node.is_main)
        for page in pages
    ]
    unlabelled = enumerate(re.sub(r' data-main="."', "", page) for page in pages)
    assert sum(
        text == expected[page_id] for page_id, text in extract(spark, model, unlabelled)
    ) > 0.9 * len(pages)


def test_handles_invalid_duplicate_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    nested_page = "<div>" * 3000 + f"<article>{STORY}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, "<"),
        (3, long_page),
        (4, nested_page),
        (4, nested_page),
    ]
    texts = Counter(extract(spark, model, rows[:2] + rows[3:]))
    assert texts == Counter(
        [
            (1, ""),
            (2, ""),
            (3, "\n".join([FIRST_PARAGRAPH] * 20_000)),
            (4, TEXT),
            (4, TEXT),
        ]
    )
    assert (
        len(extract(spark, model, rows[2:3])) == 1 and extract(spark, model, []) == []
    )


def test_untrained_model_keeps_all_text(spark):
    untrained_model = fit_extractor(frame(spark, PAGES, [(1, None)]))
    assert extract(spark, untrained_model, [(1, "<nav>a</nav><p>b")]) == [(1, "a\nb")]


def test_extracts_articles_from_sample_pages(spark, delivered):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )

    pages = read_table(spark, delivered, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert sorted(collect_tuples(main_texts(spark, delivered))) == sorted(expected)
