"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models of how words are spelled, one for toxic and one for ordinary texts,
predict each byte of a word from the bytes before it. Both back off to the same
lower orders, made of continuation counts over both classes: an expression that
is rare in one class is then judged by what the classes share, and only what
one class clearly uses more moves the score. A text is compared by its
length-normalised log-likelihoods, of the words that clearly favour one class and
of the most telling ones alone, each different word once; a small logistic
regression, fitted on texts that the compared models have not seen, turns these
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.files import flat_array, write_flat_array
from shelfstar.llm.words import coded_words, slices, words

ORDER = 8  # bytes that one count spans; eight fit an unsigned 64-bit integer
DISCOUNT = 0.75
# Log-ratio from which a word counts as telling.
TELLING = 3.0
# Words that a worker remembers the log-ratios of.
KNOWN_WORDS = 400_000
# Labelled rows used for training at most, chosen by a hash of their id.
TRAINING_ROWS = 50_000

FEATURES = ["whole", "telling", "largest", "largest_three"]

_START = b"\n" * (ORDER - 1)  # white space, so never part of a word
_END = b" "


def _spans(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ORDER bytes that ends within a word or just after it, as an
    integer, and the position of its word in `distinct`."""
    raw = np.frombuffer(b"".join(_START + w + _END for w in distinct), np.uint8)
    lengths = np.fromiter((len(w) + ORDER for w in distinct), np.int64, len(distinct))
    span = np.zeros(max(len(raw) - ORDER + 1, 0), np.uint64)
    for k in range(ORDER):
        span = span << np.uint64(8) | raw[k : k + len(span)].astype(np.uint64)
    # A word of n bytes has n + 1 spans; those that start in its last bytes
    # would reach into the next word.
    word = np.repeat(np.arange(len(distinct)), lengths)[: len(span)]
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)[: len(span)]
    own = np.arange(len(span)) - first <= lengths[word] - ORDER
    return span[own], word[own]


@dataclass
class SpellingModel:
    """Log-ratios of the two classes' probabilities of a byte after its context:
    for spans seen in training, for contexts seen (with any other byte), and
    zero for all else, where both classes use the shared counts."""

    spans: np.ndarray
    span_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    known: dict[bytes, float] = field(default_factory=dict)  # words looked up before
    folder: str = ""  # where the arrays are stored

    def store(self, folder: str) -> SpellingModel:
        """The same model, backed by files in `folder`: tasks get its name only."""
        for name, _ in _ARRAYS:
            write_flat_array(f"{folder}/{name}", getattr(self, name))
        return stored_model(folder)

    def __reduce__(self):
        return stored_model, (self.folder,)

    @classmethod
    def fit(cls, span: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> SpellingModel:
        """From the distinct `span`s and how often each class has them."""
        order = np.argsort(span)
        span = span[order]
        context = span >> np.uint64(8)
        first, run = _runs(context)
        shared = _shared_probability(span)
        ratio, unseen = np.zeros(len(span)), np.zeros(len(first))
        for sign, count in ((-1, ordinary[order]), (1, toxic[order])):
            total = _sums(count, first)
            left = np.where(total > 0, DISCOUNT * _sums(count > 0, first) / np.maximum(total, 1), 1.0)
            own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[run]
            ratio += sign * np.log(own + left[run] * shared)
            unseen += sign * np.log(left)
        return cls(span, ratio.astype(np.float32), context[first], unseen.astype(np.float32))

    def words(self, distinct: list[bytes]) -> np.ndarray:
        """Toxic less ordinary log-likelihood of each word."""
        span, word = _spans(distinct)
        ratio = _find(self.spans, self.span_ratio, span)
        new = np.isnan(ratio)
        ratio[new] = np.nan_to_num(_find(self.contexts, self.context_ratio, span[new] >> np.uint64(8)))
        return np.bincount(word, ratio, len(distinct))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text the sum of its words' log-ratios over their number; the same sum
        over its different telling words only; the largest log-ratio; and the mean of
        the largest three. Zeros for a text without words."""
        split = [words(t) for t in texts]
        kinds = [set(own) for own in split]
        new = list(set().union(*kinds).difference(self.known))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            new = list(set().union(*kinds))
        self.known.update(zip(new, self.words(new).tolist()))
        out = np.zeros((len(texts), len(FEATURES)))
        for k, (own, kind) in enumerate(zip(split, kinds)):
            if kind:
                ratio = np.fromiter(map(self.known.__getitem__, kind), float, len(kind))
                most = np.sort(np.partition(ratio, -3)[-3:]) if len(ratio) > 3 else np.sort(ratio)
                whole = np.fromiter(map(self.known.__getitem__, own), float, len(own)).mean()
                out[k] = whole, np.sort(ratio[ratio > TELLING]).sum() / len(own), most[-1], most.sum() / 3
        return out


_ARRAYS = (("spans", "<u8"), ("span_ratio", "<f4"), ("contexts", "<u8"), ("context_ratio", "<f4"))


def stored_model(folder: str) -> SpellingModel:
    """The model in `folder`. Each task opens it anew, so that a worker keeps nothing
    of it, nor of the words looked up, for what it does afterwards."""
    return SpellingModel(*[flat_array(f"{folder}/{name}", kind) for name, kind in _ARRAYS], folder=folder)


def _once(codes: np.ndarray, counts: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different word of each text once: position of the text, code of the word."""
    text = np.repeat(np.arange(len(counts)), counts)
    pair = np.unique(text * distinct + codes)
    return pair // max(distinct, 1), pair % max(distinct, 1)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the sorted `keys` that are `wanted`; not a number for other keys."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal sorted keys begin, and the run of each key."""
    new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over the runs that begin at `first`."""
    return np.add.reduceat(values, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def _shared_probability(span: np.ndarray) -> np.ndarray:
    """Probability of each span's last byte after all but its first, from the
    number of different bytes that come before, over both classes."""
    levels, longer = [], span
    for order in range(ORDER - 1, 0, -1):
        shorter, before = np.unique(longer & np.uint64(256**order - 1), return_counts=True)
        levels.append((shorter, before))
        longer = shorter
    known, value = np.zeros(1, np.uint64), np.full(1, 1 / 256)
    for order, (gram, before) in enumerate(reversed(levels)):
        first, run = _runs(gram >> np.uint64(8))
        total, kinds = _sums(before, first)[run], _sums(before > 0, first)[run]
        lower = _find(known, value, gram & np.uint64(256**order - 1))
        known, value = gram, (before - DISCOUNT + DISCOUNT * kinds * lower) / total
    return _find(known, value, span & np.uint64(256 ** (ORDER - 1) - 1))


@dataclass
class ToxicityModel:
    """The class models and the regression from their ratios to a probability."""

    spelling: SpellingModel
    weights: np.ndarray  # intercept, then one per feature

    def score(self, texts: list[str | None]) -> np.ndarray:
        z = self.weights[0] + self.spelling.features(texts) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge logistic regression (intercept first), by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0] + [1.0] * (x.shape[1] - 1)) + 1e-6 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - y)) + penalty @ w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, folder: str,
    max_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit on the texts whose id has a label (0 or 1) in `labels`, and write the
    model to `folder`.

    At most `max_rows` labelled ids are used, chosen by a hash of the id, so the
    label table that is broadcast and the counts that reach the driver are
    bounded. An id labelled twice counts as toxic if either label says so; null
    ids and labels are left out. Without labels of both classes every score is
    near 0, or near 1 if all labels are toxic.
    """
    chosen = F.broadcast(
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    texts = texts.select("text", "label", (F.xxhash64("id", F.lit(1)) % 2 == 0).alias("half"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            distinct, codes, counts = coded_words(batch.column("text").to_pylist())
            text, word = _once(codes, counts, len(distinct))
            part = (2 * batch.column("half").cast("int8").to_numpy() + batch.column("label").to_numpy())[text]
            span, of = _spans(distinct)
            grams, at = np.unique(span, return_inverse=True)
            columns = [
                np.bincount(at, np.bincount(word[part == k], minlength=len(distinct))[of], len(grams))
                for k in range(4)
            ]
            yield pa.record_batch(
                [pa.array(x.astype(np.int64)) for x in (grams.view(np.int64), *columns)],
                ["span", "c0", "c1", "c2", "c3"],
            )

    grams = (
        texts.mapInArrow(count, "span long, c0 long, c1 long, c2 long, c3 long")
        .groupBy("span").agg(*[F.sum(f"c{k}").cast("int").alias(f"c{k}") for k in range(4)]).toArrow()
    )
    span = grams["span"].to_numpy().view(np.uint64)
    counts = [grams[f"c{k}"].to_numpy() for k in range(4)]
    del grams
    halves = []
    for k in (0, 2):
        seen = counts[k] + counts[k + 1] > 0
        half = SpellingModel.fit(span[seen], counts[k][seen], counts[k + 1][seen])
        halves.append(half.store(f"{folder}/half-{k // 2}"))
        del half

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = batch.column("half").cast("int8").to_numpy()
            texts = batch.column("text").to_pylist()
            found = np.where(own[:, None] == 1, halves[0].features(texts), halves[1].features(texts))
            yield pa.record_batch(
                [*(pa.array(x) for x in found.T), batch.column("label")], [*FEATURES, "label"]
            )

    schema = "".join(f"{name} double, " for name in FEATURES) + "label int"
    sample = texts.mapInArrow(features, schema).toPandas().sort_values(["label", *FEATURES])
    spelling = SpellingModel.fit(span, counts[0] + counts[2], counts[1] + counts[3]).store(f"{folder}/all")
    toxic = sample["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        certain = 30.0 if toxic.any() else -30.0
        return ToxicityModel(spelling, np.r_[certain, np.zeros(len(FEATURES))])
    return ToxicityModel(spelling, _logistic(sample[FEATURES].to_numpy(), toxic * 1.0))


def scores(docs: DataFrame, text_col: str, model: ToxicityModel, name: str = "score") -> DataFrame:
    """`docs` with column `name`: the probability, 0 to 1, that a text is toxic.
    A null or blank text gets the score of a text without any telling word; an empty
    table stays empty; a column that has the name already is replaced."""
    judge = F.arrow_udf(lambda text: _in_slices(text, model), "double")
    return docs.withColumn(name, judge(F.col(text_col)))


def _in_slices(text: pa.Array, model: ToxicityModel) -> pa.Array:
    batch = pa.record_batch([text], ["text"])
    parts = [model.score(s.column("text").to_pylist()) for s in slices([batch], "text")]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0))
