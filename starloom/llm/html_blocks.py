"""Parse HTML into leaf text blocks and derive features and labels from the markup alone."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline elements. All other elements start and end a block.
_INLINE_ELEMENTS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)

# Elements that have no content and no end tag.
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that can appear inside a paragraph without implicitly closing it.
_EMBEDDED_ELEMENTS = set(
    "audio button canvas label math object option picture select svg video".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tag names and `class`, `id` and `role` keywords that indicate main content or boilerplate.
CONTENT_ELEMENTS = "article main".split()
CONTENT_WORDS = "article content entry main post story".split()
BOILERPLATE_ELEMENTS = (
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disqus footer header hidden login"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies share sidebar signup social sponsor sponsored subscribe toolbar widget"
).split()

CONTENT_TOKENS = frozenset([*CONTENT_ELEMENTS, *(f".{word}" for word in CONTENT_WORDS)])
BOILERPLATE_TOKENS = frozenset(
    [*BOILERPLATE_ELEMENTS, *(f".{word}" for word in BOILERPLATE_WORDS)]
)

# No alternative can fail once its prefix matches, so unclosed markup never causes a quadratic scan.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])
             (?:[^<>]*/> | .*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")

# Limits the number of tokens per path, regardless of nesting depth.
_MAX_PATH_TOKENS = 64


class Block(NamedTuple):
    """A text block. `path` holds its common ancestors' tag names and dot-prefixed class tokens."""

    text: str
    path: frozenset[str]
    link_share: float


def leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, name, attributes = markup.groups()
        if is_end_tag:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.finish_block()
    return parser.blocks


def infer_markup_labels(blocks: list[Block]) -> list[bool] | None:
    """Flag main content blocks using semantic markup, or return None if no block qualifies."""
    for content_tokens in ({"article"}, CONTENT_TOKENS):
        labels = [
            bool(block.path & content_tokens) and not block.path & BOILERPLATE_TOKENS
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


class _PageParser:
    """Tracks open elements and the current block, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        # Stack of open elements: (tag name, path, depth of the innermost block element).
        self._open = [("", frozenset(), 0)]
        self._open_names = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._path: frozenset[str] | None = None

    def start(self, name: str, attributes: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.finish_block()
        if name in _VOID_ELEMENTS or name in ("html", "head", "body"):
            return
        while name not in _INLINE_ELEMENTS and self._implies_end(name):
            self._close_from(self._open[-1][2])
        _, path, block_depth = self._open[-1]
        block_depth = block_depth if name in _INLINE_ELEMENTS else len(self._open)
        self._open.append(
            (name, _extend_path(path, _tokens(name, attributes)), block_depth)
        )
        self._open_names[name] += 1

    def end(self, name: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.finish_block()
        if self._open_names[name]:
            # An inline end tag cannot close an element outside its enclosing block.
            stop_depth = self._open[-1][2] if name in _INLINE_ELEMENTS else 0
            for depth in range(len(self._open) - 1, stop_depth, -1):
                if self._open[depth][0] == name:
                    self._close_from(depth)
                    break

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF.sub(_truncate_char_ref, text))
        self._texts.append(text)
        if text and not text.isspace():
            path = self._open[-1][1]
            self._path = path if self._path is None else self._path & path
            self._linked += (
                len(text)
                if self._open[-1][0] in _INLINE_ELEMENTS and "a" in path
                else 0
            )

    def finish_block(self) -> None:
        if self._path is not None:
            text = "".join(self._texts)
            self.blocks.append(
                Block(" ".join(text.split()), self._path, self._linked / len(text))
            )
        self._texts, self._linked, self._path = [], 0, None

    def _implies_end(self, name: str) -> bool:
        block_tag = self._open[self._open[-1][2]][0]
        return block_tag in _IMPLIED_END_TAGS.get(name, ()) or (
            block_tag == "p" and name not in _EMBEDDED_ELEMENTS
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_names[self._open.pop()[0]] -= 1


def _tokens(name: str, attributes: str) -> tuple[str, ...]:
    tokens = [name]
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        value = "".join(values)
        if attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            tokens.append(".hidden")
        for label in value.split() if attribute in ("class", "id", "role") else ():
            words = [word.lower() for word in _WORD.findall(label)]
            # Names like "has-sidebar" refer to a nearby element rather than this one.
            if not {"has", "no", "with", "without"} & set(words):
                tokens += [f".{word}" for word in words]
    return tuple(tokens)


@lru_cache(maxsize=1 << 14)
def _extend_path(path: frozenset[str], tokens: tuple[str, ...]) -> frozenset[str]:
    if "article" in path:
        # Unlike the site header, a header inside an article contains the article's title.
        tokens = tuple(
            "title" if token.lstrip(".") == "header" else token for token in tokens
        )
    extended = path.union(tokens)
    return (
        extended
        if len(extended) <= _MAX_PATH_TOKENS
        else path | (extended & (CONTENT_TOKENS | BOILERPLATE_TOKENS))
    )


def _truncate_char_ref(reference: re.Match) -> str:
    """Truncate a numeric character reference to stay within Python's integer parsing limit.

    Any value with eight significant digits is already outside the Unicode range.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"
