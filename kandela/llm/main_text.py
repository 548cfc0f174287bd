"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is either main text or not.  Its tag, the words of its
class, id and role, and whether it directly holds a long text speak for one or
the other; potentials between parent and child make neighbours agree.
Sum-product messages run from the leaves up and from the root down, which gives
each element's exact probability.  The weights are trained on labelled pages by
the gradient of their likelihood.

Messages of all pages of a batch are passed together, one tree level at a time.

The text of elements that are more likely main text is joined in page order.
White space within a block becomes one space, and blocks stand apart by an empty
line.  Scripts, styles, comments in the markup and the page's head are never
text.  A null or empty page has an empty text; unclosed elements end where a
browser would end them, and elements nested deeper than ``DEEPEST`` become siblings,
so reading takes time in proportion to the page's length.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.frames import map_columns
from kandela.llm.labelled_pages import LABELLED_PAGES

#: The rest of a tag: a quote only quotes right after an equals sign.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
#: Elements without markup inside: whatever they hold, only their own end tag ends them.
_RAW_TEXT = "|".join(
    rf"""(?i:<{name}(?=[\s/>]){_REST}(?<!/)>.*?(?:</{name}(?=[\s/>])[^>]*>|\Z))"""
    for name in ("script", "style", "title", "noscript", "iframe"))
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|{_RAW_TEXT}|<(/?)([a-zA-Z][^\s/>]*+)({_REST})>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|data-content)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_UNSEEN = {"script", "style", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end an open one of the same group, up to the element that holds the group.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
_LONG_TEXT = 80
DEEPEST = 512


class OpenElements:
    """The open elements of a page, also by name, so that closing one does not walk over the others."""

    ANY_BLOCK = "any block"

    def __init__(self, root: int):
        self.elements = [("", root)]
        self.places: dict[str, list[int]] = defaultdict(list)

    @property
    def innermost(self) -> int:
        return self.elements[-1][1]

    @property
    def parent(self) -> int:
        """The element that a new one hangs on."""
        return self.elements[min(len(self.elements), DEEPEST) - 1][1]

    def _lists(self, name: str) -> list[list[int]]:
        return [self.places[name], self.places[self.ANY_BLOCK]] if name in _BLOCKS else [self.places[name]]

    def open(self, name: str, element: int) -> None:
        for places in self._lists(name):
            places.append(len(self.elements))
        self.elements.append((name, element))

    def _last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def close(self, names: Iterable[str], barriers: Iterable[str] = ()) -> None:
        """Close the innermost open element among ``names``, unless a barrier is open inside it."""
        at = self._last(names)
        if at and at >= self._last(barriers):
            while len(self.elements) > at:
                for places in self._lists(self.elements.pop()[0]):
                    places.pop()


@dataclass
class Forest:
    """Elements of several pages: parents, depths and kinds, and pieces of text by block."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[tuple[str, str]] = field(default_factory=list)
    long: list[bool] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)
    blocks: int = 0

    def _open(self, parent: int, kind: tuple[str, str]) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.kinds.append(kind)
        self.long.append(False)
        return len(self.parents) - 1

    def _text(self, element: int, text: str) -> None:
        if text:
            self.pieces.append((self.blocks, element, text))
            if len(text) >= _LONG_TEXT:
                self.long[element] = True

    def add(self, page: str) -> None:
        """Read one page into the forest."""
        # No tag begins after the last '>', but a comment can.
        last = page.rfind(">") + 1
        page = page[:last] + page[last:].partition("<!--")[0].replace("<", "&lt;")
        inside = OpenElements(self._open(-1, ("", "")))
        self.blocks += 1
        at, skip = 0, ""
        for token in _TOKEN.finditer(page):
            name = (token[2] or "").lower()
            if skip:
                if token[1] and name == skip:
                    at, skip = token.end(), ""
                continue
            self._text(inside.innermost, page[at:token.start()])
            at = token.end()
            if not name:
                continue
            if name in _BLOCKS:
                self.blocks += 1
            if token[1]:
                inside.close((name,), () if name in _BLOCKS else (inside.ANY_BLOCK,))
            elif name in _UNSEEN:
                skip = "" if token[3].endswith("/") else name
            elif name in _VOID:
                self._text(inside.innermost, " ")
            else:
                if name in _BLOCKS:
                    inside.close(("p",), (inside.ANY_BLOCK,))
                if name in _SIBLINGS:
                    inside.close(*_SIBLINGS[name])
                inside.open(name, self._open(inside.parent, (name, token[3])))
        if not skip:
            self._text(inside.innermost, page[at:])


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def traits(kind: tuple[str, str]) -> set[str]:
    """What an element's tag and naming attributes say about it."""
    name, attributes = kind
    found = _attributes(attributes) if attributes else {}
    return {f"<{name}>", *(_NAME.findall(" ".join(v for k, v in found.items() if k != "data-content").lower()))}


@dataclass
class PageModel:
    """Weights of traits, and log potentials of parent state by child state."""

    weights: dict[str, float]
    together: np.ndarray

    def fields(self, forest: Forest, known: dict[tuple[str, str], float]) -> np.ndarray:
        for kind in set(forest.kinds) - known.keys():
            known[kind] = sum(self.weights.get(t, 0.0) for t in traits(kind)) + self.weights["bias"]
        return np.array([known[k] for k in forest.kinds]) + self.weights["long text"] * np.array(forest.long)


def _passed(field_: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Log odds that a neighbour with log odds ``field_`` sends along potentials ``t[to, from]``."""
    return np.logaddexp(t[1, 0], t[1, 1] + field_) - np.logaddexp(t[0, 0], t[0, 1] + field_)


def propagate(fields: np.ndarray, parents: np.ndarray, depths: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element's log odds from the whole tree, those from its own part, and its parent's without it."""
    own, up = fields.copy(), np.zeros(len(fields))
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max(initial=0) + 1)))
    for level in reversed(levels[1:]):
        up[level] = _passed(own[level], together)
        np.add.at(own, parents[level], up[level])
    total, outside = own.copy(), np.zeros(len(fields))
    for level in levels[1:]:
        outside[level] = total[parents[level]] - up[level]
        total[level] += _passed(outside[level], together.T)
    return total, own, outside


def train(pages: list[str], steps: int = 3000, penalty: float = 0.01) -> PageModel:
    """Fit weights and potentials by the gradient of the labelled pages' likelihood."""
    forest = Forest()
    for page in pages:
        forest.add(page)
    parents, depths = np.array(forest.parents), np.array(forest.depths)
    truth = np.zeros(len(parents))
    for i, (_, attributes) in enumerate(forest.kinds):
        mark = _attributes(attributes).get("data-content") if attributes else None
        truth[i] = {"yes": 1.0, "no": 0.0}.get(mark, truth[parents[i]] if parents[i] >= 0 else 0.0)
    found = [traits(k) | {"bias"} | ({"long text"} if long else set()) for k, long in zip(forest.kinds, forest.long)]
    names = sorted(set().union(*found))
    x = np.array([[n in f for n in names] for f in found], float)
    child = np.flatnonzero(parents >= 0)
    alike = np.array([[1.0, -1.0], [-1.0, 1.0]])
    w, together = np.zeros(len(names)), 0.5 * alike
    pairs = np.array([[((truth[parents[child]] == a) & (truth[child] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        total, own, outside = propagate(x @ w, parents, depths, together)
        joint = np.array([[together[a, b] + a * outside[child] + b * own[child] for b in (0, 1)] for a in (0, 1)])
        joint = np.exp(joint - joint.max((0, 1)))
        expected = (joint / joint.sum((0, 1))).sum(2)
        w += 0.05 * (x.T @ (truth - 1 / (1 + np.exp(-total))) - penalty * w)
        # One strength for agreement and its opposite for difference: an element of no opinion then sends none.
        together += 0.01 * alike * ((alike * (pairs - expected)).sum() / 4 - penalty * together[0, 0])
    return PageModel(dict(zip(names, w.tolist())), together)


def extract(pages: list[str | None], model: PageModel, known: dict[tuple[str, str], float]) -> list[str]:
    """The main text of each page."""
    forest, ends = Forest(), []
    for page in pages:
        forest.add(page or "")
        ends.append(len(forest.pieces))
    total, _, _ = propagate(model.fields(forest, known), np.array(forest.parents), np.array(forest.depths), model.together)
    main = (total > 0).tolist()
    texts, at = [], 0
    for end in ends:
        blocks: dict[int, list[str]] = {}
        for block, element, text in forest.pieces[at:end]:
            if main[element]:
                blocks.setdefault(block, []).append(text)
        at = end
        cleaned = (" ".join(html.unescape("".join(b)).split()) for b in blocks.values())
        texts.append("\n\n".join(b for b in cleaned if b))
    return texts


def _batches(column: pa.Array, characters: int = 2_000_000) -> Iterator[list[str | None]]:
    held, size = [], 0
    for value in column:
        held.append(value.as_py())
        size += len(held[-1] or "")
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def main_texts(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train(LABELLED_PAGES))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        known: dict[tuple[str, str], float] = {}
        texts = [t for held in _batches(batch.column(2)) for t in extract(held, shared.value, known)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_columns(pages.select("page_id", "url", "html"), f"page_id {id_type}, url string, text string", each)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
