"""The main text of web pages, by a linear-chain conditional random field.

A page is a sequence of leaf blocks: the text between two block-level tags.
Features of a block come from the tags above it, from what their names, classes
and ids say, and from its text.  The field learns from labelled pages which
blocks are content and how content follows content; Viterbi decoding labels a
page as a whole.

Pages label themselves where their markup names the article.  Those labels and
what element names usually mean (the prior of the weights) train the field,
each page once more by its text features alone, which carry over to pages whose
markup says nothing.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import texts_of
from cohortlens.session import ship_to_workers

# Labelled pages that the weights are fitted on.
TRAINING_PAGES = 300

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>", re.S
)
_ATTRIBUTES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

UNREAD = frozenset("script style noscript template svg iframe object title select textarea option".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLES = frozenset(("main", "article"))
# Elements that end an open one of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

# What element names, classes and ids say about the text below them.
ROLES = {
    "content": "article main content post entry story body-text articlebody",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs",
    "header": "header masthead topbar",
    "footer": "footer colophon copyright legal",
    "sidebar": "aside sidebar widget rail related recommended trending share social tags",
    "notice": "notice cookie cookies consent banner gdpr popup modal alert dialog overlay disclaimer",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion",
    "form": "form login signup subscribe subscription newsletter search button label fieldset",
    "comment": "comment comments reply replies respond disqus discussion",
}
_ROLE_OF = {name: role for role, names in ROLES.items() for name in names.split()}
_FOR_CONTENT = frozenset(("content",))

# Words of compound names that say where or what an element is, but not what it is about.
LAYOUT = frozenset(
    "area bar block body bottom box button col column container content footer group head header heading icon image inner "
    "item items label left link links list main outer panel primary right row secondary section slot small text title top "
    "unit widget wrap wrapper".split()
)

# Elements that hold running text; their ids are targets of links.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())

# Prior weights for content: what a name says counts until labelled pages say otherwise.
PRIOR = {"content": 4.0, "links": -4.0, "hidden": -12.0} | {role: -10.0 for role in ROLES if role != "content"}

Block = tuple[str, tuple[str, ...]]


class Element:
    """An element of a page: its tag, its roles, those of its tag name alone, and the
    elements around it."""

    __slots__ = ("tag", "roles", "own", "around")

    def __init__(self, tag: str, attributes: str, around: tuple[Element, ...], inside: bool):
        self.tag, self.roles, self.around = tag, _roles(tag, attributes, inside), around
        self.own = frozenset({_ROLE_OF[tag]} if tag in _ROLE_OF else ())


def _named_roles(name: str, inside: bool) -> set[str]:
    """The roles that a class or id names, as a whole or by its parts.

    Inside an article a part counts only if layout words, numbers and other roles follow:
    "tags-list" is a list of tags, "tags-explained" a section about them.
    """
    if name in _ROLE_OF:
        return {_ROLE_OF[name]}
    roles: set[str] = set()
    for part in reversed(re.split(r"[_-]+", name)):
        if part in _ROLE_OF:
            roles.add(_ROLE_OF[part])
        elif inside and part not in LAYOUT and not part.isdigit():
            break
    return roles


def _roles(tag: str, attributes: str, inside: bool) -> frozenset[str]:
    """The roles that a tag and its attributes name; ``inside`` an article or not."""
    roles = {_ROLE_OF[tag]} if tag in _ROLE_OF else set()
    if attributes:
        for attribute, *values in _ATTRIBUTES.findall(attributes):
            if not (inside and tag in PARAGRAPHS and attribute.lower() == "id"):
                for name in "".join(values).lower().split():
                    roles |= _named_roles(name, inside)
        if "hid" in attributes.lower() or "none" in attributes.lower():
            if _HIDDEN.search(attributes):
                roles.add("hidden")
    return frozenset(roles)


def leaf_blocks(page: str) -> list[Block]:
    """The text of each leaf block of a page in order, and its features."""
    found: list[tuple[str, tuple[Element, ...], int]] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked = 0
    at = 0
    above: tuple[Element, ...] = ()

    def close() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                found.append((text, above, linked))
            parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        start = m.start()
        if start > at:
            piece = page[at:start]
            if not parts and not piece.isspace():
                above = tuple(stack)
            if parts or not piece.isspace():
                parts.append(piece)
                if stack and any(e.tag == "a" for e in stack[-3:]):
                    linked += len(piece)
        elif start < at:
            continue
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br" and parts:
            parts.append(" ")
        if m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag in UNREAD:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not m[3].endswith("/"):
            if tag in CLOSES_ITSELF:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == tag:
                        del stack[i:]
                        break
                    if stack[i].tag not in INLINE:
                        break
            inside = any(e.tag in _ARTICLES for e in stack)
            stack.append(Element(tag, m[3], tuple(stack) if tag in _ARTICLES else (), inside))
    if at < len(page):
        if not parts:
            above = tuple(stack)
        parts.append(page[at:])
    close()
    _clear_wrappers(found)
    return [(text, _features(text, above, linked)) for text, above, linked in found]


def _clear_wrappers(blocks: list[tuple[str, tuple[Element, ...], int]]) -> None:
    """Take from the page's wrappers what their classes and ids say against content.

    Wrappers are html, body, the main element, the article and all elements around them.
    Their classes tell of the page's layout or topic ("has-sidebar", "category-legal").
    The article is the longest one, within the main element if there is one, unless more
    text stands outside of all articles and other parts, as beside a list of teasers.
    """
    wrappers = {e for _, above, _ in blocks for e in above[:2] if e.tag in ("html", "body")}
    scope = blocks
    for tag in ("main", "article"):
        lengths: dict[Element, int] = {}
        plain = 0
        for text, above, _ in scope:
            inside = next((e for e in above if e.tag == tag), None)
            if inside:
                lengths[inside] = lengths.get(inside, 0) + len(text)
            elif all(e in wrappers or e.roles <= _FOR_CONTENT for e in above):
                plain += len(text)
        longest = max(lengths, key=lengths.__getitem__, default=None)
        if longest and (tag == "main" or lengths[longest] >= plain):
            wrappers.update(longest.around, [longest])
            scope = [b for b in scope if longest in b[1]]
    for e in wrappers:
        e.roles = e.roles & _FOR_CONTENT | e.roles & {"hidden"} | e.own


def _features(text: str, above: tuple[Element, ...], linked: int) -> tuple[str, ...]:
    found: set[str] = set()
    for e in above:
        found |= e.roles
        if e.roles and "content" not in e.roles:
            found.discard("content")
    found.update("<" + e.tag for e in above if e.tag not in ("html", "body"))
    words = text.count(" ") + 1
    found.add("words" + str(min(6, int(math.log2(words)))))
    found.add("ends." if text[-1] in ".!?:;\"”»…" else "ends-")
    if 2 * linked > len(text):
        found.add("links")
    return tuple(found)


class PageModel:
    """Weights of the field: for each feature how much it speaks for content, and for each
    pair of neighbouring labels."""

    def __init__(self, weights: dict[str, float], follow: list[list[float]]):
        self.weights, self.follow = weights, follow

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (1: content), by Viterbi decoding."""
        (stay, enter), (leave, keep) = self.follow
        score = (0.0, 0.0)
        back: list[tuple[int, int]] = []
        weight = self.weights.get
        for i, (_, features) in enumerate(blocks):
            content = sum(weight(f, 0.0) for f in features)
            if i == 0:
                score = (0.0, content)
                continue
            out, into = (score[0] + stay, score[1] + leave), (score[0] + enter, score[1] + keep)
            back.append((int(out[1] > out[0]), int(into[1] > into[0])))
            score = (max(out), max(into) + content)
        path = [int(score[1] > score[0])]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]

    def main_text(self, page: str) -> str:
        blocks = leaf_blocks(page)
        return "\n".join(text for (text, _), label in zip(blocks, self.labels(blocks)) if label) if blocks else ""


def own_labels(blocks: list[Block]) -> list[int] | None:
    """Labels that the markup of a page gives its blocks, or None if it names no article."""
    if not any("content" in features for _, features in blocks):
        return None
    away = set(PRIOR) - {"content", "links"}
    return [int("content" in features and away.isdisjoint(features)) for _, features in blocks]


def train_page_model(pages: list[list[tuple[tuple[str, ...], int]]], steps: int = 150) -> PageModel:
    """Fit the field to labelled sequences of block features by gradient ascent on their
    likelihood, with the prior as the centre of a Gaussian penalty."""
    names = sorted({f for page in pages for features, _ in page for f in features} | set(PRIOR))
    number = {name: i for i, name in enumerate(names)}
    centre = np.array([PRIOR.get(name, 0.0) for name in names])
    weights, follow = centre.copy(), np.array([[1.0, -1.0], [-1.0, 1.0]])
    longest = max((len(p) for p in pages), default=0)
    present = np.zeros((longest, len(pages), len(names)), np.float32)
    truth = np.zeros((longest, len(pages)), int)
    there = np.zeros((longest, len(pages)), bool)
    for j, page in enumerate(pages):
        for i, (features, label) in enumerate(page):
            present[i, j, [number[f] for f in features]] = 1
            truth[i, j], there[i, j] = label, True
    speed_w, speed_f = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps if pages else 0):
        content = present @ weights.astype(np.float32)
        emit = np.stack([np.zeros_like(content), content], axis=-1).astype(float)
        forward, backward = emit.copy(), np.zeros_like(emit)
        for i in range(1, longest):
            step = np.logaddexp.reduce(forward[i - 1][:, :, None] + follow, axis=1) + emit[i]
            forward[i] = np.where(there[i][:, None], step, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(follow + (emit[i + 1] + backward[i + 1])[:, None, :], axis=2)
            backward[i] = np.where(there[i + 1][:, None], step, 0.0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        share = np.exp(forward[..., 1] + backward[..., 1] - total) * there
        gradient = np.einsum("ijk,ij->k", present, (truth - share) * there) - 2.0 * (weights - centre)
        pairs = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                expected = np.exp(forward[:-1, :, a] + follow[a, b] + emit[1:, :, b] + backward[1:, :, b] - total)
                pairs[a, b] = (((truth[:-1] == a) & (truth[1:] == b)) - expected)[there[1:]].sum()
        pairs -= 0.1 * follow
        speed_w += gradient**2
        speed_f += pairs**2
        weights = weights + 0.5 * gradient / np.sqrt(speed_w)
        follow = follow + 0.5 * pairs / np.sqrt(speed_f)
    return PageModel(dict(zip(names, weights.tolist())), follow.tolist())


def learn_from_pages(
    pages: DataFrame,
    training_pages: int = TRAINING_PAGES,
    html_column: str = "html",
    longest: int = 100_000,
    most_blocks: int = 100,
) -> PageModel:
    """Train on about ``training_pages`` pages chosen by a hash of their html, as far as
    they name their article; without any, the prior alone decides.  Only pages of fewer than
    ``longest`` characters and at most ``most_blocks`` blocks train the field."""
    named = pages.select(F.col(html_column).alias("html")).where(F.length(html_column) < longest).distinct()
    share = F.lit(1_000_000.0 * training_pages / max(1, named.count()))
    chosen = named.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share)
    labelled = []
    for page in sorted(r["html"] for r in chosen.collect()):
        blocks = leaf_blocks(page)
        labels = own_labels(blocks)
        if labels and len(blocks) <= most_blocks:
            full = [features for _, features in blocks]
            bare = [tuple(f for f in features if f.startswith(("words", "ends", "links"))) for features in full]
            labelled += [list(zip(full, labels)), list(zip(bare, labels))]
    return train_page_model(labelled)


def extract_main_text(pages: DataFrame, model: PageModel, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``: its content blocks in
    order, joined by line breaks; empty for a null, empty or textless page."""
    ship_to_workers(pages.sparkSession)

    @F.pandas_udf(T.StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.main_text(page) for page in texts_of(batch)], dtype=object)

    return pages.withColumn(name, extract(F.col(html_column)))
