"""Synthetic labelled pages for training the block classifier when no annotations are available.

Pages combine common sections in three markup styles: semantic elements, descriptive classes, and
plain ``div`` elements, where only word counts and link densities distinguish the article.
"""

from __future__ import annotations

import random
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from mienframe.operators.sizing import create_local_dataframe

# Maps each page section to its semantic element and CSS class.
_MARKUP = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance, self._serial = rng, count()
        self._marks_furniture = rng.random() < 0.75
        self._marks_article = self._marks_furniture and rng.random() < 0.7
        self._clutter = rng.choice([0.1, 0.5, 0.7, 0.9])
        self.main_blocks = []

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._serial)}"
            for _ in range(self._chance.randint(min_words, max_words))
        )

    def _links(self, max_words: int) -> str:
        n_links = self._chance.randint(2, 6)
        return "".join(
            f'<li><a href="/">{self._words(1, max_words)}</a>' for _ in range(n_links)
        )

    def _part(self, section: str, inner_html: str) -> str:
        element, css_class = _MARKUP[section]
        is_marked = (
            self._marks_article if section == "article" else self._marks_furniture
        )
        start_tag = (
            self._chance.choice([element, f'div class="{css_class}"'])
            if is_marked
            else "div"
        )
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _maybe(self, section: str, inner_html: str) -> str:
        return (
            self._part(section, inner_html)
            if self._chance.random() < self._clutter
            else ""
        )

    def _aside(self, section: str) -> str:
        """Generate optional plain-text boilerplate. Long blocks are only detectable by their markup."""
        return self._maybe(section, self._words(1, 60 if self._marks_furniture else 9))

    def _main(
        self, tag: str, min_words: int, max_words: int, link_fraction: float = 0
    ) -> str:
        self.main_blocks.append(self._words(min_words, max_words))
        words = self.main_blocks[-1].split()
        n_linked = round(len(words) * link_fraction)
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def _article(self) -> str:
        block_specs = [
            ("p", 17, 150),
            ("p", 17, 60),
            ("p", 17, 80, 0.25),
            ("p", 1, 16),
            ("h2", 1, 8),
        ]
        if self._marks_article:
            block_specs += [("p", 1, 2), ("li", 2, 12, 0.5)]
        # Some articles, such as poems or lists, have only one type of block.
        sampled_specs = self._chance.sample(
            block_specs, self._chance.randint(1, len(block_specs))
        )
        body = self._chance.choices(sampled_specs, k=self._chance.randint(1, 8))
        if not self._marks_furniture:
            body = [
                block_specs[0],
                *chain.from_iterable((spec, block_specs[1]) for spec in body[3:]),
            ]
        title = [("h1", 1, 14)] if self._chance.random() < 0.7 else []
        blocks = [self._main(*spec) for spec in title + body]
        if self._marks_furniture:
            blocks.insert(self._chance.randint(1, len(blocks)), self._aside("advert"))
        related_links = (
            f"<ul>{self._links(8)}</ul>" if self._chance.random() < 0.3 else ""
        )
        return self._part("article", "".join(blocks) + related_links)

    def html(self) -> str:
        comment = self._part("article", f"<p>{self._words(3, 80)}</p>")
        sections = [
            self._aside("notice"),
            self._aside("header"),
            self._maybe("menu", self._links(2)),
            self._aside("advert"),
            self._article(),
            f"<div>{self._words(1, 40)}</div>" if self._marks_article else "",
            self._maybe("comments", comment) if self._marks_furniture else "",
            self._maybe("sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}"),
            self._aside("form"),
            self._maybe("footer", self._links(2)),
            self._aside("footer"),
        ]
        return f"<html><body>{''.join(sections)}</body></html>"


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 500, seed: int = 0
) -> DataFrame:
    """Generate pages with columns ``html`` and ``main_blocks`` (the text of each article block)."""
    rng = random.Random(seed)
    pages = [
        (page.html(), page.main_blocks)
        for page in (_PageGenerator(rng) for _ in range(n_pages))
    ]
    return create_local_dataframe(
        spark, pages, "html string, main_blocks array<string>"
    )
