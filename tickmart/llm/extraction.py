"""Main text of web pages by a recurrent labeller of text blocks.

A page is read as a sequence of text blocks. For each block a bidirectional
LSTM sees the names on its path of elements and its hashed words, and says
from the context of the whole page whether it belongs to the main text.

The network is trained on pages of the corpus that mark their article. Their
blocks are also set into other layouts, with the names that sites commonly give
to articles, menus, adverts, comments and the like, so that it learns these
names and not the wording of the training pages.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements within a line of text; all others part blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no other elements.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of the same name begins.
SINGLE = frozenset("p li dt dd option tr td th".split())
# A quote opens a value only behind an equals sign; another tag ends one that isn't closed.
_ATTRIBUTES = r"(?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^<>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*)({_ATTRIBUTES})>|<[!?][^<>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """A text and the names on its path: those that the labeller is taught, and the places of all others."""

    path: tuple[str | int, ...]
    text: str


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role, without plural s."""
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    return (f"<{tag}>", *(w.removesuffix("s") for w in _WORD.findall(found.lower())))


class Path:
    """The open elements of a page; each step takes the same time however many are open."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, tuple[str | int, ...]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.open: Counter[str | int] = Counter()
        self.names: tuple[str | int, ...] | None = ()

    def push(self, tag: str, names: tuple[str, ...]) -> None:
        taught = tuple(n if n in TAUGHT else place(n) for n in names)
        self.places[tag].append(len(self.elements))
        self.elements.append((tag, taught))
        for name in taught:
            self.open[name] += 1
            if self.open[name] == 1:
                self.names = None

    def close(self, tag: str) -> None:
        """End the last element of this name and all in it; without one, nothing."""
        if not self.places[tag]:
            return
        for _ in range(len(self.elements) - self.places[tag][-1]):
            inner, names = self.elements.pop()
            self.places[inner].pop()
            for name in names:
                self.open[name] -= 1
                if not self.open[name]:
                    del self.open[name]
                    self.names = None

    def now(self) -> tuple[str | int, ...]:
        if self.names is None:
            self.names = tuple(self.open)
        return self.names


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, without markup, scripts and styles."""
    page = page or ""
    found: list[Block] = []
    path = Path()
    text: list[str] = []

    def close() -> None:
        if words := html.unescape("".join(text)).split():
            found.append(Block(path.now(), " ".join(words)))
        text.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        if token[2] or (tag in SINGLE and path.places[tag] and (tag == "p" or path.elements[-1][0] == tag)):
            path.close(tag)
        if not token[2] and tag not in EMPTY:
            path.push(tag, element_names(tag, token[4]))
    text.append(page[at:])
    close()
    return found


PATH_SIZE, WORD_SIZE, HIDDEN = 656, 32, 24  # at this size no two names listed below share a place
SIZE = PATH_SIZE + WORD_SIZE + 3


def place(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_SIZE


def features(page: Sequence[Block]) -> np.ndarray:
    """One row per block: names on its path, hashed words, and its length."""
    rows = np.zeros((len(page), SIZE), "f4")
    for row, block in zip(rows, page, strict=True):
        row[[name if isinstance(name, int) else place(name) for name in block.path]] = 1
        words = block.text.lower().split()
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount([zlib.crc32(w.encode()) % WORD_SIZE for w in words], minlength=WORD_SIZE) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, block.text[-1] in ".!?", 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.weights = {
            name: (draw.standard_normal(shape) / np.sqrt(HIDDEN * 4)).astype("f4")
            for way in "fb"
            for name, shape in ((f"x{way}", (SIZE, 4 * HIDDEN)), (f"h{way}", (HIDDEN, 4 * HIDDEN)), (f"o{way}", (HIDDEN,)))
        }

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, learning: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of one direction and, for learning, what it needs of each step."""
        weights, steps = self.weights, range(x.shape[1])
        inputs = x @ weights[f"x{way}"]
        hidden, cell = (np.zeros((len(x), HIDDEN), "f4") for _ in range(2))
        states, kept = np.zeros((*x.shape[:2], HIDDEN), "f4"), []
        for t in steps if way == "f" else reversed(steps):
            z = inputs[:, t] + hidden @ weights[f"h{way}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            take, keep, show = np.split(gates, 3, axis=1)
            on = mask[:, t, None]
            before = (hidden, cell)
            cell = np.where(on, keep * cell + take * new, cell)
            hidden = np.where(on, show * np.tanh(cell), hidden)
            states[:, t] = hidden
            if learning:
                kept.append((t, gates, new, cell, *before))
        return states, kept

    def __call__(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of each block to be main text."""
        return _sigmoid(sum(self._read(x, mask, way)[0] @ self.weights[f"o{way}"] for way in "fb"))

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by backpropagation through time."""
        read = {way: self._read(x, mask, way, learning=True) for way in "fb"}
        chance = _sigmoid(sum(read[way][0] @ self.weights[f"o{way}"] for way in "fb"))
        error = ((chance - target) * mask / mask.sum()).astype("f4")
        found = {}
        for way, (states, kept) in read.items():
            found[f"o{way}"] = np.einsum("nt,nth->h", error, states)
            inner = np.zeros((*x.shape[:2], 4 * HIDDEN), "f4")
            recurrent = np.zeros_like(self.weights[f"h{way}"])
            d_hidden, d_cell = (np.zeros((len(x), HIDDEN), "f4") for _ in range(2))
            for t, gates, new, cell, old_hidden, old_cell in reversed(kept):
                on = mask[:, t, None]
                take, keep, show = np.split(gates, 3, axis=1)
                d_hidden = d_hidden + error[:, t, None] * self.weights[f"o{way}"]
                bent = np.tanh(cell)
                d_inner = d_cell + d_hidden * show * (1 - bent**2)
                d_gates = np.concatenate([d_inner * new, d_inner * old_cell, d_hidden * bent], axis=1) * gates * (1 - gates)
                d_z = np.where(on, np.concatenate([d_gates, d_inner * take * (1 - new**2)], axis=1), 0)
                inner[:, t] = d_z
                recurrent += old_hidden.T @ d_z
                d_hidden = np.where(on, d_z @ self.weights[f"h{way}"].T, d_hidden)
                d_cell = np.where(on, d_inner * keep, d_cell)
            found[f"h{way}"] = recurrent
            found[f"x{way}"] = np.einsum("nti,ntj->ij", x, inner, optimize=True)
        return found


def batches(lengths: Sequence[int], size: int, most_blocks: int = 16_384) -> Iterator[list[int]]:
    """Places of pages of similar length: up to ``size`` together, and ``most_blocks`` with their padding."""
    own: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if own and (len(own) == size or (len(own) + 1) * lengths[i] > most_blocks):
            yield own
            own = []
        own.append(i)
    if own:
        yield own


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features of several pages as one array, and which of its rows are blocks."""
    if len(pages) == 1 and len(pages[0]):
        return pages[0][None], np.ones((1, len(pages[0])), bool)
    x = np.zeros((len(pages), max(1, *map(len, pages)), SIZE), "f4")
    for row, page in zip(x, pages, strict=True):
        row[: len(page)] = page
    return x, x[:, :, -1] > 0


# What sites name the parts of a page: elements, then words of class or id.
ARTICLE = ["<article>", "<main>", "<div> article", "<div> content", "<div> main content", "<div> post", "<div> post body", "<div> entry content", "<section> story", "<div> text", "<div>", "<section>", ""]
BOILERPLATE = (
    ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<button>", "<select>", "<dialog>", "<menu>"]
    + [f"<div> {name}" for name in (
        "ad, advert, advertisement, banner, breadcrumb, comment, comment list, consent, cookie, cookie notice, copyright, discussion, footer, form, header, login, menu, modal, "
        "nav, navbar, navigation, newsletter, notice, notification, pagination, popup, promo, recommended, related, reply, search, share, sidebar, site header, social, sponsor, sponsored, subscribe, tag, toolbar, widget, warning, alert"
    ).split(", ")]
    + ["<section> comment", "<ol> comment list", "<ul> menu", "<section> related", "<section> comment reader", "<aside> ad", "<aside> sidebar", "<p> ad", "<p> notice", "<p> comment", "<ul> nav"]
)
WRAPPERS = ["", "<div>", "<div> wrapper", "<div> container", "<div> page", "<div> row", "<main>"]
TAUGHT = frozenset(name for path in (*ARTICLE, *BOILERPLATE, *WRAPPERS) for name in path.split())


def marked(page: Sequence[Block]) -> list[bool]:
    """Whether each block is in the page's own article, by the element's name."""
    unwanted = {p.split()[-1] for p in BOILERPLATE if p.startswith("<div> ")} | {p for p in BOILERPLATE if " " not in p}
    return [bool({"<article>", "<main>"} & {*b.path}) and not unwanted & {*b.path} for b in page]


def relaid(text: Sequence[str], other: Sequence[str], draw: random.Random) -> tuple[list[Block], list[bool]]:
    """A page of the article ``text`` in a random layout, with parts filled from ``other``."""
    page: list[tuple[Block, bool]] = []
    root = (*draw.choice(["<html> <body>", "<html> <body>", "<body>", ""]).split(), *draw.choice(WRAPPERS).split())
    article = (*root, *draw.choice(ARTICLE).split(), *draw.choice(["", "", "<div>", "<article>"]).split())

    def extra(path: tuple[str, ...]) -> None:
        names = draw.choice(BOILERPLATE).split()
        inner = draw.choice(["", "", "<p>", "<ul> <li>", "<div>", "<h2>", "<h3>"]).split()
        for _ in range(draw.choice([1, 1, 2, 5])):
            page.append((Block((*path, *names, *inner), draw.choice(other)), False))

    for _ in range(draw.randrange(4)):
        extra(root)
    for i, words in enumerate(text):
        if draw.random() < 0.5 / len(text):
            extra(article)
        kind = draw.choice(["<h1>", "<h1>", "<p>"]) if i == 0 else draw.choice(["<p>"] * 12 + ["<h2>", "<h3>", "<ul> <li>", "<ol> <li>", "<blockquote>", "<blockquote> <p>", "<div>", "<table> <tr> <td>", "<pre>", ""])
        page.append((Block((*article, *kind.split()), words), True))
    for path in (article, root, root):
        if draw.random() < 0.6:
            extra(path)
    return [b for b, _ in page], [wanted for _, wanted in page]


def train(pages: Sequence[str], layouts: int = 12, rounds: int = 12, rate: float = 0.01) -> Labeller:
    """Fit the labeller on pages that mark their article, as they are and relaid."""
    draw, examples = random.Random(0), []
    read = [(page, marked(page)) for page in map(blocks, pages)]
    every = [b.text for page, _ in read for b in page]
    for page, wanted in read:
        examples.append((page, wanted))
        own = [b.text for b, w in zip(page, wanted, strict=True) if w]
        examples += [relaid(own[: draw.randrange(1, 20)] or ["-"], every, draw) for _ in range(layouts)]
    inputs = [features(page) for page, _ in examples]
    model, step = Labeller(), 0
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    groups = list(batches([len(x) for x in inputs], 48))
    for turn in range(rounds):
        draw.shuffle(groups)
        for own in groups:
            x, mask = padded([inputs[i] for i in own])
            target = np.zeros(mask.shape, "f4")
            for row, i in zip(target, own, strict=True):
                row[: len(inputs[i])] = examples[i][1]
            step += 1
            for k, g in model.gradients(x, mask, target).items():  # Adam
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = rate * (1 - turn / rounds) / (1 - 0.9**step)
                model.weights[k] -= size * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, examples: int = 150) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. Blocks
    come in page order, parted by an empty line; white space in a block is one
    space. A page that is null, empty or has no main text gives an empty text.
    Learns from about ``examples`` pages that have an ``article`` or ``main``
    element (the bound of the training sample). Repeated rows come back
    repeated; an empty table gives no rows.

    Returns ``page_id, url, text, n_chars``.
    """
    source = F.col("html").cast("string")
    known = pages.where(source.rlike(r"(?i)<(article|main)\b"))
    share = examples / max(1, known.count())
    drawn = F.pmod(F.xxhash64("page_id", source), F.lit(1 << 30)) / (1 << 30)
    sample = sorted(r[0] for r in known.where(drawn < share).select(source).collect())
    model = pages.sparkSession.sparkContext.broadcast(train(sample or ["<main><p>-</p></main>"]))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for start in range(0, table.num_rows, 1024):
                some = table.slice(start, 1024)
                read = [blocks(page.as_py()) for page in some.column(2)]
                texts = [""] * len(read)
                for own in batches([len(page) for page in read], 64):
                    x, mask = padded([features(read[i]) for i in own])
                    for i, chances in zip(own, model.value(x, mask), strict=True):
                        texts[i] = "\n\n".join(b.text for b, chance in zip(read[i], chances, strict=False) if chance > 0.5)
                size = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(texts, pa.string()), size], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), source).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
