"""Generate synthetic labelled pages in common layouts to train the extractor when no labelled data is available.

The text is placeholder content, since the model only sees markup and text lengths. Each page section is
marked up with a semantic element, a descriptive class or id, or neither.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.page_tree import HINT_WORDS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
    "notice": ("dialog", "aside"),
}
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_OTHER = f' {LABEL_ATTRIBUTE}="0"'


def generate_labelled_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Deterministically generate ``num_pages`` labelled pages in an ``html`` column."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [PageGenerator(seed).page() for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(num_pages).select(generate_html("id").alias("html"))


class PageGenerator:
    """Generates a random labelled HTML page from a seed."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(
            [(1, 0), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )

    def page(self) -> str:
        boilerplate_prob = self._random.choice([0.15, 0.4, 0.6])
        top = self._some(
            boilerplate_prob, self._notice, self._header, self._advert
        ) + self._some(0.7, self._menu)
        after_article = self._some(
            boilerplate_prob, self._comments, self._sidebar, self._form, self._advert
        )
        bottom = self._some(0.8, self._footer) + self._some(
            boilerplate_prob / 3, self._notice
        )
        left = self._some(boilerplate_prob / 2, self._sidebar)
        right = self._some(boilerplate_prob, self._sidebar)
        if self._chance(0.1):
            return f"<body{_MAIN}>{self._story() if self._chance(0.2) else top + self._story() + after_article + bottom}"
        if self._chance(0.05):
            row = f"<tr><td>{self._links(10)}<td{_MAIN}>{self._story()}<td>{right}"
            if self._chance(0.5):
                return f"{top}<table>{row}</table>{bottom}"
            return f"<table><tr><td>{self._links(10)}{row}<tr><td>{self._words(50)}{self._links(10)}</table>"

        middle = self._wrapped(
            self._some(boilerplate_prob / 3, self._menu, self._advert)
            + self._article()
            + after_article
        )
        page = self._wrapped(top + self._wrapped(left + middle + right) + bottom)
        return f"<form><input>{page}</form>" if self._chance(0.03) else page

    def _article(self) -> str:
        if self._chance(0.07):
            return f"<h1{_MAIN}>{self._words(50)}</h1>" + self._part(
                "content", self._body(), _MAIN
            )
        if self._named and self._chance(0.07):
            first, second = (
                self._part("content", html, _MAIN, telling=True)
                for html in (self._story(), self._body())
            )
            return first + self._advert() + second
        return self._part("content", self._story(), _MAIN)

    def _story(self) -> str:
        title = self._line(self._random.choice(["h1"] * 7 + ["h2", "h2", "div"]), 50)
        if self._chance(0.2):
            title = self._part("header", title + self._some(0.5, self._byline), _MAIN)
        body = self._body()
        if self._chance(0.25):
            body = (
                f"<div{self._name('content', self._chance(self._named))}>{body}</div>"
            )
        ending = self._some(
            0.15, self._sharing, self._footer, self._comments, telling=True
        )
        return (title if self._chance(0.8) else "") + body + ending

    def _body(self) -> str:
        class_attr = self._name("content", self._chance(0.2))

        def render_div() -> str:
            return f"<div{class_attr}>{self._words(200)}</div>"

        def render_section() -> str:
            heading = self._line("h2", 30) if self._chance(0.5) else ""
            return f"<section>{heading}{self._several(4, self._passage)}</section>"

        render_block = self._random.choice(
            [self._passage] * 6
            + [render_div, render_div, render_section, self._bare_text]
        )
        boilerplate = (
            self._advert,
            self._sidebar,
            self._form,
            self._sharing,
            self._notice,
            self._menu,
        )
        num_blocks = self._random.choice([1, 1, 2, 4, 7, 16])
        boilerplate_prob = self._random.choice([0, 0.03, 0.1])
        return "".join(
            render_block() + self._some(boilerplate_prob, *boilerplate, telling=True)
            for _ in range(num_blocks)
        )

    def _passage(self) -> str:
        def render_list_item() -> str:
            return (
                f"<li>{self._link(25) if self._chance(0.2) else self._words(50)}</li>"
            )

        if self._chance(0.7):
            return self._line("p", self._random.choice([10, 200, 300]))
        return self._random.choice(
            [
                self._line(
                    self._random.choice(["h2", "h3", "h4", "pre", "blockquote"]), 50
                ),
                f"<p>{self._words(100)}{self._link(15)}{self._words(60)}</p>",
                f"<p>{self._link(30)}{self._words(15)}</p>",
                f"<p>{self._words(100)}<br>{self._words(100)}</p>",
                f"<blockquote>{self._line('p', 120)}</blockquote>",
                f"<figure><img>{self._line('figcaption', 50)}</figure>",
                f"<ul>{self._line('li', 40)}{self._several(4, render_list_item)}</ul>",
                f"<ol>{self._line('li', 80)}{self._several(4, render_list_item)}</ol>",
                f"<table>{self._several(3, lambda: '<tr>' + self._line('td', 15) * 2)}</table>",
            ]
        )

    def _bare_text(self) -> str:
        return self._words(200) + "<br>"

    def _header(self) -> str:
        link = self._link(12)
        site_name = self._random.choice(
            [link, f"<h1>{link}</h1>", self._line("h1", 10), self._line("div", 12)]
        )
        return self._part(
            "header",
            site_name
            + self._some(0.4, lambda: self._line("p", 50), self._menu, self._form),
        )

    def _menu(self, telling: bool = False) -> str:
        return self._part("menu", self._links(8), telling=telling)

    def _footer(self, telling: bool = False) -> str:
        return self._part(
            "footer",
            self._remark() + self._some(0.4, lambda: self._links(10)),
            telling=telling,
        )

    def _sidebar(self, telling: bool = False) -> str:
        def render_widget() -> str:
            return self._line("h3", 15) + self._random.choice(
                [self._links(35), self._remark(), self._links(20)]
            )

        return self._part(
            "sidebar",
            self._several(2, render_widget) if self._chance(0.7) else self._remark(),
            telling=telling,
        )

    def _notice(self, telling: bool = False) -> str:
        buttons = self._some(0.5, lambda: "<button></button>", lambda: self._link(10))
        return self._part("notice", self._remark() + buttons, telling=telling)

    def _advert(self, telling: bool = False) -> str:
        ad_html = self._random.choice(
            [self._remark(), self._link(40), self._words(40) + self._link(15)]
        )
        if self._chance(0.2):
            tag = self._random.choice(["p", "span"])
            return f"<{tag}{self._name('advert', True)}{_OTHER}>{self._words(60)}</{tag}><br>"
        return self._part("advert", ad_html, telling=telling)

    def _form(self, telling: bool = False) -> str:
        return self._part(
            "form", self._remark() + "<input><button></button>", telling=telling
        )

    def _sharing(self, telling: bool = False) -> str:
        links = self._some(0.5, lambda: self._words(8)) + self._links(8)
        return self._part("sharing", links, telling=telling and self._chance(0.7))

    def _byline(self) -> str:
        return self._part("sharing", self._words(30), telling=True)

    def _comments(self, telling: bool = False) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        author = self._random.choice(
            [
                "",
                self._link(10),
                *(self._line(author_tag, 12) for author_tag in ("b", "div", "h4")),
            ]
        )
        opening = f"<{tag}{self._name('comment', self._chance(self._named))}>{author}"
        thread = self._several(
            6,
            lambda: f"{opening}{self._several(2, lambda: self._line('p', 160))}</{tag}>",
        )
        heading = self._some(
            0.6, lambda: self._line(self._random.choice(["h2", "h3"]), 12)
        )
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._part(
            "comment", heading + thread + self._some(0.3, self._form), telling=telling
        )

    def _part(
        self, hint: str, inner_html: str, label: str = _OTHER, telling: bool = False
    ) -> str:
        """Wrap ``inner_html`` in a labelled element. ``telling`` forces a tag or class that identifies its role."""
        if hint in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._random.choice(_SEMANTIC_TAGS[hint])
            use_hint_class = self._chance(self._named / 2)
        else:
            tag = self._random.choice(["div", "div", "div", "section"])
            use_hint_class = telling or self._chance(
                max(self._named, 0.6 * self._semantic)
            )
            if use_hint_class and "<" not in inner_html and self._chance(0.3):
                tag = "p"
        return f"<{tag}{self._name(hint, use_hint_class)}{label}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.5):
            return inner_html
        tag = "main" if self._chance(self._semantic / 3) else "div"
        hint = self._random.choice(["content"] * 6 + ["sidebar", "header", "advert"])
        return f"<{tag}{self._name(hint, self._chance(self._named / 2))}>{inner_html}</{tag}>"

    def _name(self, hint: str, telling: bool) -> str:
        if not telling:
            return self._random.choice(
                ["", f' class="c{self._random.randrange(1000)}"']
            )
        hints = ["content", hint] if self._chance(0.15) else [hint]
        return f' class="{"-".join(self._random.choice(HINT_WORDS[hint_key].split()) for hint_key in hints)}"'

    def _links(self, length: int) -> str:
        if self._chance(0.6):
            return (
                f"<ul>{self._several(6, lambda: f'<li>{self._link(length)}</li>')}</ul>"
            )
        return self._several(6, lambda: self._link(length) + " | ")

    def _remark(self) -> str:
        return (
            self._words(80)
            if self._chance(0.5)
            else self._several(3, lambda: self._line("p", 100))
        )

    def _link(self, length: int) -> str:
        return f'<a href="/">{self._words(length)}</a>'

    def _line(self, tag: str, length: int) -> str:
        return f"<{tag}>{self._words(length)}</{tag}>"

    def _words(self, median_length: int) -> str:
        return "word " * max(
            round(median_length * self._random.lognormvariate(0, 1) / 5), 1
        )

    def _some(
        self, probability: float, *renderers: Callable[..., str], **options: bool
    ) -> str:
        return "".join(
            render(**options) for render in renderers if self._chance(probability)
        )

    def _several(self, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
