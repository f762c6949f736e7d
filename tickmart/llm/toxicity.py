"""Toxicity scores from weak supervision.

Many simple voters look at each text of a labelled sample: word lists stated
here, word lists drawn from the sample, and patterns. Human labels are noisy,
so they are one more voter. A generative model of the votes estimates how often
each voter is right, and which voters repeat each other: given the true class,
every vote depends on that of one other voter. Its posterior of the true class
is what a linear classifier learns to tell from the words alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_AT_ONCE = 512
# Distinct words that a task remembers before it starts anew.
MOST_KNOWN = 1 << 20

# Words of abuse by kind, each in English, German, French and Spanish.
WORD_LISTS = {
    "stupidity": "idiot moron stupid dumb imbecile fool dimwit dummkopf idioten blöd trottel crétin débile abruti imbécile tonto estúpido idiota",
    "contempt": "loser clown pathetic worthless useless failure versager erbärmlich wertlos nichtsnutz minable raté inútil patético perdedor fracasado",
    "filth": "trash scum garbage vermin filth disgusting abschaum müll dreck widerlich ordure racaille dégoûtant basura escoria asqueroso",
    "threat": "kill murder hurt strangle beat töten stirb umbringen tuer crève frapper matar muere golpear",
    "swearing": "damn crap bastard hell arse scheiße verdammt mistkerl merde salaud connard mierda cabrón maldito",
}
PATTERNS = {
    "addressed": re.compile(r"\b(?:you|du|tu|vous|usted)\b[^.!?\n]{0,20}\b(?:are|bist|es|êtes|eres)\b[^.!?\n]{0,20}!", re.I),
    "masked word": re.compile(r"\b[a-zA-Z]{1,2}\*{2,}[a-zA-Z]*"),
    "shouting": re.compile(r"(?:\b[A-ZÀ-Þ]{3,}\b[^\w\n]*){5}"),
    "repeated marks": re.compile(r"[!?]{3}"),
}
LEARNED_LISTS = 12
# A list votes for toxic from this share of words on.
LEAST_SHARE = 1 / 500
# The shares of clean and of toxic texts that people label as toxic.
LABELLED_TOXIC = (0.02, 0.9)

# ASCII letters and digits and all other characters make words.
_PARTED = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_PARTED).split()


def stems(word: bytes) -> list[str]:
    """A word, its beginnings of 4 to 7 characters, and the stated lists that have it."""
    text = word.decode(errors="replace")
    found = [text, *(f"{text[:n]}-" for n in range(4, 8) if len(text) >= n)]
    return found + [f"list {name}" for name in _LISTS_OF.get(text, ())]


_LISTS_OF: defaultdict[str, list[str]] = defaultdict(list)
for _name, _words in WORD_LISTS.items():
    for _word in _words.split():
        _LISTS_OF[_word].append(_name)


class Sample(NamedTuple):
    """Shares of each text's words that have a feature, as a sparse matrix."""

    names: list[str]
    row: np.ndarray
    feature: np.ndarray
    share: np.ndarray
    rows: int

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen features as a dense matrix."""
        at = np.full(len(self.names), -1)
        at[chosen] = np.arange(len(chosen))
        keep = at[self.feature] >= 0
        dense = np.zeros((self.rows, len(chosen)))
        dense[self.row[keep], at[self.feature[keep]]] = self.share[keep]
        return dense


def read_sample(texts: list[str]) -> Sample:
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    read = [np.fromiter(map(known.__getitem__, words(t)), "i4") for t in texts]
    lengths = np.array([len(r) for r in read])
    pairs, counts = np.unique(np.repeat(np.arange(len(read)), lengths) * len(known) + np.concatenate(read), return_counts=True)
    row, word = np.divmod(pairs, max(1, len(known)))
    names: defaultdict[str, int] = defaultdict()
    names.default_factory = names.__len__
    own = [list(map(names.__getitem__, stems(w))) for w in known]
    cells, shares = [], []
    for place in range(max(map(len, own), default=0)):  # one feature of each word at a time
        feature = np.array([o[place] if place < len(o) else -1 for o in own], "i4")[word]
        there = feature >= 0
        found, back = np.unique(row[there] * len(names) + feature[there], return_inverse=True)
        cells.append(found)
        shares.append(np.bincount(back, counts[there]) / lengths[found // len(names)])
    cell = np.concatenate([*cells, np.empty(0, "i8")])
    return Sample(list(names), cell // max(1, len(names)), cell % max(1, len(names)), np.concatenate([*shares, np.empty(0)]), len(texts))


def telling(sample: Sample, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How surely texts that hold a feature often enough are more common among toxic ones, in standard errors."""
    often, size = sample.share >= LEAST_SHARE, len(sample.names)
    parts = [weight * toxic, weight * (1 - toxic)]
    found = [np.bincount(sample.feature[often], part[sample.row[often]], size) for part in parts]
    one, other = (part.sum() + 1 for part in parts)
    overall = (found[0] + found[1] + 1) / (one + other)
    return (found[0] / one - found[1] / other) / np.sqrt(overall * (1 - overall) * (1 / one + 1 / other) + 1e-12)


def votes(texts: list[str], sample: Sample, strength: np.ndarray, surely: float = 4.0) -> np.ndarray:
    """Which voters take each text for toxic: stated lists, learned lists, then patterns."""
    at = {name: i for i, name in enumerate(sample.names)}
    stated = [[at[f"list {name}"]] if f"list {name}" in at else [] for name in WORD_LISTS]
    strong = [i for i in np.argsort(-strength, kind="stable")[:1000] if strength[i] > surely and not sample.names[i].startswith("list ")]
    lists = stated + [strong[i::LEARNED_LISTS] for i in range(LEARNED_LISTS)]
    cast = [sample.columns(np.array(chosen, "i8")).max(1, initial=0) >= LEAST_SHARE for chosen in lists]
    cast += [np.array([bool(p.search(t)) for t in texts]) for p in PATTERNS.values()]
    return np.array(cast, float).T


def dependence(cast: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Mutual information of each two voters among texts of one class."""
    total = weight.sum() + 2
    both = (cast.T @ (cast * weight[:, None]) + 0.5) / total
    one = (weight @ cast + 1) / total
    found = np.zeros_like(both)
    for p, a, b in ((both, one, one), (one[:, None] - both, one, 1 - one), (one[None] - both, 1 - one, one), (1 - one[:, None] - one[None] + both, 1 - one, 1 - one)):
        p = np.maximum(p, 1e-9)
        found += p * np.log(p / np.outer(a, b))
    return found


def strongest_tree(links: np.ndarray) -> list[tuple[int, int]]:
    """Voters, each with the one before it on which it depends most; the first has none (-1)."""
    order, best, near = [(0, -1)], links[0].copy(), np.zeros(len(links), int)
    left = set(range(1, len(links)))
    while left:
        voter = max(left, key=lambda i: best[i])
        order.append((voter, int(near[voter])))
        left.remove(voter)
        closer = links[voter] > best
        best[closer], near[closer] = links[voter][closer], voter
    return order


def true_class(cast: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The posterior chance that each text is toxic, by expectation maximisation.

    How far labels can be trusted is given (``LABELLED_TOXIC``); all else about
    the voters is estimated.
    """
    toxic = np.where(label > 0, 0.9, 0.05)
    for _ in range(rounds):
        parts = [weight * (1 - toxic), weight * toxic]
        tree = strongest_tree(sum(part.sum() * dependence(cast, part) for part in parts))
        odds = []
        for part, labelled in zip(parts, LABELLED_TOXIC, strict=True):
            log = np.log((part.sum() + 1) / (weight.sum() + 2)) + np.log(np.where(label > 0, labelled, 1 - labelled))
            for voter, other in tree:
                mine, seen = cast[:, voter], cast[:, other] if other >= 0 else np.zeros(len(cast))
                for state in (0, 1):
                    at = seen == state
                    chance = (part[at] @ mine[at] + 0.5) / (part[at].sum() + 1)
                    log[at] += np.log(np.where(mine[at] > 0, chance, 1 - chance))
            odds.append(log)
        toxic = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -30, 30)))
    return toxic


class Classifier(NamedTuple):
    bias: float
    weights: dict[str, float]
    beginnings: set[str]

    def weigh(self, word: bytes) -> float:
        if word.decode(errors="replace")[:4] not in self.beginnings:
            return 0.0
        return sum(self.weights.get(s, 0.0) for s in stems(word))


def fit(texts: list[str], labels: list[int], weight: np.ndarray, features: int = 512, ridge: float = 0.1, unit: float = 0.01) -> Classifier:
    """Logistic regression of the label model's posterior on the shares of the most telling features."""
    sample, label = read_sample(texts), np.array(labels, float)
    weight = weight / weight.mean()
    toxic = true_class(votes(texts, sample, telling(sample, label, weight)), label, weight)
    strength = np.abs(telling(sample, toxic, weight))
    chosen = np.argsort(-strength, kind="stable")[:features]
    chosen = chosen[strength[chosen] > 0]
    known = sample.columns(chosen)
    known = np.column_stack([known / unit, np.ones(len(known))])
    held = np.append(np.full(len(chosen), ridge), 1e-3)
    found = np.zeros(known.shape[1])
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(known @ found, -30, 30)))
        slope = known.T @ (weight * (toxic - chance)) - held * found
        curve = known.T @ (known * (weight * (chance * (1 - chance) + 1e-4))[:, None]) + np.diag(held)
        found += np.linalg.solve(curve, slope)
    weights = {sample.names[i]: float(w) for i, w in zip(chosen, found[:-1] / unit, strict=True)}
    return Classifier(float(found[-1]), weights, {name[:4] for name in [*weights, *_LISTS_OF]})


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_texts: int, longest: int) -> tuple[list[str], list[int], np.ndarray]:
    """Labelled texts, about half of ``most_texts`` a class, with the number that each stands for."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    rates = {value: min(1.0, most_texts / 2 / size) for value, size in sizes.items()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(drawn < F.when(F.col("label") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0)))
    # About ``most_texts`` ids, however many labels there are.
    texts = docs.where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    rows = sorted((r["text"], int(r["label"])) for r in texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
    return [r[0] for r in rows], [r[1] for r in rows], np.array([1 / rates[r[1]] for r in rows])


def scored(docs: DataFrame, labels: DataFrame, label: str, most_texts: int = 4000, longest: int = 50_000) -> DataFrame:
    """Score every text of ``docs`` for toxicity.

    ``docs`` needs ``doc_id`` and ``text``. ``labels`` needs ``doc_id`` and the
    column ``label``, which is 1 for toxic and 0 for clean; rows with another
    value tell nothing, and of two labels for one document the higher counts.
    Other columns are ignored. The model is fitted on a sample of about
    ``most_texts`` labelled texts, none of them over ``longest`` bytes. Scores use
    the whole text and nothing else.

    Returns ``doc_id, score, predicted``: the score is from 0 to 1, and
    ``predicted`` is 1 from 0.5 on. Null texts and texts without words are
    scored as texts without any telling word. Unless both classes have labelled
    texts, all scores are 0. Repeated rows come back repeated; an empty table
    gives no rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts, marks, weight = labelled_sample(docs, labels, label, most_texts, longest)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, marks, weight) if 0 < sum(marks) < len(marks) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        weights = np.empty(0)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                found = np.zeros(some.num_rows)
                if model.value:
                    if len(known) > MOST_KNOWN:
                        known.clear()
                        weights = np.empty(0)
                    read = [np.fromiter(map(known.__getitem__, words(text)), "i4") for text in some.column(1).to_pylist()]
                    fresh = islice(known, len(weights), None)
                    weights = np.append(weights, np.fromiter(map(model.value.weigh, fresh), "f8"))
                    means = np.array([weights[r].mean() if len(r) else 0 for r in read])
                    found = 1 / (1 + np.exp(-np.clip(means + model.value.bias, -30, 30)))
                yield pa.record_batch([some.column(0), pa.array(found), pa.array((found >= 0.5).astype("i4"))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, score double, predicted int")
