"""Data augmentation: generate synthetic pages with varied layouts from a crawl's own words.

A crawl sample may contain only a few templates. Pages with comments, sidebars, notices and forms
in varying markup keep the block labeller from overfitting to those templates.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from starloom.llm.html_blocks import (
    CONTENT_WORDS,
    BOILERPLATE_ELEMENTS,
    BOILERPLATE_WORDS,
)

# HTML templates for a block of body text, weighted towards plain paragraphs.
_TEXT_TEMPLATES = [
    *["<p>{}</p>"] * 10,
    "<p><b>{}</b></p>",
    "<p><em>{}</em></p>",
    "<div>{}</div>",
    "<blockquote>{}</blockquote>",
    "<pre><code>{}</code></pre>",
    "<section><p>{}</p></section>",
    "<figure><figcaption>{}</figcaption></figure>",
]


class SyntheticPageGenerator:
    """Generates pages with semantic markup, deterministically for the given words and RNG state."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._draw = rng
        random_words = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9)))
            for _ in range(1000)
        ]
        self._words = [*words, *random_words]

    def page(self) -> str:
        """Generate a page with one article surrounded by boilerplate."""
        content_id = self._draw.choice(CONTENT_WORDS)
        outer_tag, inner_tag = self._draw.choice(
            [
                ("div", "article"),
                ("main", "article"),
                ("div", "main"),
                ("div", f"div id={content_id}"),
            ]
        )
        body = _render_element(inner_tag, self._article()) + self._some_furniture(2)
        nav = _render_element("nav", self._links()) if self._draw.random() < 0.6 else ""
        return (
            nav
            + self._some_furniture(2)
            + _render_element(outer_tag, body)
            + self._some_furniture(2)
        )

    def _article(self) -> str:
        title = _render_element("h1", self._text(1, 12))
        parts = [
            self._draw.choice(
                [title, title, title, _render_element("header", title), ""]
            )
        ]
        builders = [self._passage, self._heading, self._list, self._furniture]
        count = self._draw.choice([0, 1, 2, 3, 4, 6, 9, 14, 24])
        parts += [
            build() for build in self._draw.choices(builders, [16, 2, 1, 2], k=count)
        ]
        return "".join(parts)

    def _some_furniture(self, max_blocks: int) -> str:
        return "".join(
            self._furniture() for _ in range(self._draw.randint(0, max_blocks))
        )

    def _furniture(self) -> str:
        rng = self._draw
        builders = [
            self._links,
            self._heading,
            self._passage,
            self._comment,
            self._notice,
        ]
        content = "".join(
            build() for build in rng.choices(builders, k=rng.choice([1, 1, 2, 3]))
        )
        if rng.random() < 0.3:
            return _render_element(rng.choice(BOILERPLATE_ELEMENTS), content)
        tag = rng.choice(["div", "div", "div", "section", "ul", "p", "span"])
        content = self._text(1, 40) if tag in ("p", "span") else content
        return (
            _render_element(f"{tag} class={rng.choice(BOILERPLATE_WORDS)}", content)
            + "<br>"
        )

    def _passage(self) -> str:
        link = f" <a>{self._text(1, 4)}</a>" if self._draw.random() < 0.2 else ""
        return self._draw.choice(_TEXT_TEMPLATES).format(self._text(2, 300) + link)

    def _heading(self) -> str:
        return _render_element(f"h{self._draw.randint(1, 4)}", self._text(1, 8))

    def _list(self) -> str:
        outer_tag, inner_tag = self._draw.choice(
            [("ul", "li"), ("ol", "li"), ("table", "td")]
        )
        return _render_element(
            outer_tag,
            "".join(_render_element(inner_tag, self._text(1, 20)) for _ in range(3)),
        )

    def _links(self) -> str:
        count = self._draw.randint(1, 6)
        return _render_element(
            "ul", "".join(f"<li><a>{self._text(1, 5)}</a>" for _ in range(count))
        )

    def _notice(self) -> str:
        return self._text(1, 25)

    def _comment(self) -> str:
        wrapper = self._draw.choice(["div", "li", "article", "div class=content"])
        return _render_element(wrapper, f"<p>{self._text(3, 120)}</p>")

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._draw.random())
        start = self._draw.randrange(len(self._words) - count)
        return escape(" ".join(self._words[start : start + count]))


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"
