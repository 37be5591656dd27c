"""Tag toxic words with a linear-chain conditional random field and score documents by its marginals.

Only whole documents are labelled, so the training tokens are labelled first: a
word counts as toxic in a toxic document when almost all distinct contexts
(neighbour, word, neighbour) of the word, or of its first letters, stand in toxic
documents. Contexts instead of occurrences keep copied documents from making
their ordinary words look toxic. The field has two tags; its features are the
word and its first letters, which catch inflected and compound forms. The
forward-backward marginals give the expected number of toxic words of a document
and the offending places, and a logistic curve turns the former into a score.

The model is fitted on a bounded sample of labelled documents and is a few
megabytes of numbers; scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fraudlens.llm.words import PUNCTUATION, mix, slices, word_hashes
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
#: Most pieces of these documents with a toxic word, and most without one, that the field learns from.
TRAINING_PIECES = 20_000
#: Share of a word's contexts in toxic documents from which it is labelled toxic.
TOXIC_SHARE = 0.8
#: Bytes of a word's beginning that are features of their own.
BEGINNINGS = (5, 7)
#: Hashed weights per feature.
WEIGHT_BITS = 18
FEATURES = 1 + len(BEGINNINGS)
#: Bytes of text scored at a time.
SLICE_BYTES = 1 << 20
#: Words of a text that messages pass through one after another, and most such pieces side by side.
PIECE_WORDS = 64
PIECES_TOGETHER = 4096

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass
class TaggerModel:
    """Weights of the words and their beginnings; transition weights; the score's curve."""

    weights: np.ndarray
    transitions: np.ndarray
    curve: np.ndarray


def _forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words and their beginnings, a row for each form; words per text."""
    hashes, counts = word_hashes(texts, PUNCTUATION, True, BEGINNINGS)
    return (hashes >> np.uint64(32)).astype(np.uint32), counts


def _features(words: np.ndarray) -> np.ndarray:
    """Weight numbers of the words' forms."""
    slots = (words >> np.uint32(32 - WEIGHT_BITS)).astype(np.int32)
    slots += (np.arange(len(words), dtype=np.int32) << WEIGHT_BITS)[:, None]
    return slots


def _messages(odds: np.ndarray, lengths: np.ndarray, move: np.ndarray, start: np.ndarray | float = 1.0,
              end: np.ndarray | float = 1.0) -> tuple[np.ndarray, ...]:
    """Forward and backward messages as odds of the toxic tag. ``odds``: places x texts.

    ``start`` and ``end``: what the words before and after each text say about
    its first and last word. Returned last is what the text says about the word
    after its last place and about the word before it.
    """
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    (stay, enter), (leave, keep) = move
    for t in range(len(odds)):
        state = np.minimum(odds[t] * start, 1e30)
        ahead[t] = state
        start = (enter + state * keep) / (stay + state * leave)
    behind[-1] = state = end
    for t in range(len(odds) - 2, -1, -1):
        state = np.minimum(odds[t + 1] * state, 1e30)
        state = np.where(t + 1 < lengths, (leave + state * keep) / (stay + state * enter), 1.0)
        behind[t] = state
    state = np.minimum(odds[0] * state, 1e30)
    return ahead, behind, start, (leave + state * keep) / (stay + state * enter)


def marginals(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """P(toxic) of every word. ``scores``: the words' weights, text after text; ``counts``: words per text.

    Messages pass from word to word, but soon forget where they began. So the
    texts are cut into short pieces that all run side by side, and a piece runs
    again while its neighbours' messages to it still change. When none does,
    the messages are those of whole texts.
    """
    odds, move = np.exp(np.clip(scores, -30, 30)), np.exp(transitions)
    number = -(-counts // PIECE_WORDS)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - (np.cumsum(number) - number)[text]
    begins = (np.cumsum(counts) - counts)[text] + nth * PIECE_WORDS
    lengths = np.minimum(counts[text] - nth * PIECE_WORDS, PIECE_WORDS)
    places, later = np.arange(PIECE_WORDS)[:, None], np.flatnonzero(nth)
    ahead, behind, changed = np.empty_like(odds), np.empty_like(odds), np.ones(len(text), bool)
    start, end, onward, back = np.ones((4, len(text)))  # messages to each piece, and from it
    for _ in range(number.max(initial=0)):  # each time at least one more piece of each text is final
        rows = np.flatnonzero(changed)
        for some in (rows[i:i + PIECES_TOGETHER] for i in range(0, len(rows), PIECES_TOGETHER)):
            inside = places < lengths[some]
            at = np.where(inside, begins[some] + places, 0)
            *messages, onward[some], back[some] = _messages(np.where(inside, odds[at], 1.0), lengths[some], move, start[some], end[some])
            ahead[at[inside]], behind[at[inside]] = (m[inside] for m in messages)
        changed[:] = False
        changed[later] = onward[later - 1] != start[later]
        changed[later - 1] |= back[later] != end[later - 1]
        if not changed.any():
            break
        start[later], end[later - 1] = onward[later - 1], back[later]
    both = np.minimum(ahead * behind, 1e30)
    return (both / (1 + both)).astype(float)


def _word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, forms of their words, row of each word, place of each word) of the texts, a slice at a time."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words, counts = _forms(part.column("text"))
            begins = np.cumsum(counts) - counts
            yield part, words, np.repeat(np.arange(len(counts)), counts), np.arange(len(words[0])) - np.repeat(begins, counts)


def _toxic_forms(sample: DataFrame) -> list[np.ndarray]:
    """For each kind of form, those that stand almost only in toxic documents, counted by distinct contexts."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, rows, place in _word_forms(batches):
            before, after = np.roll(words[0], 1).astype(np.uint64), np.roll(words[0], -1)
            before[place == 0] = 0
            after[np.roll(place == 0, -1)] = 0
            context = mix((before << np.uint64(32)) + words[0]) + after
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[rows].astype(np.int32)
            once = np.unique(context * np.uint64(2) + toxic.astype(np.uint64), return_index=True)[1]
            yield pa.record_batch([context.view(np.int64)[once], toxic[once], *words.view(np.int32)[:, once]],
                                  ["context", "toxic", *names])

    names = [f"form_{i}" for i in range(FEATURES)]
    found = sample.select("text", "toxic").mapInArrow(contexts, "context long, toxic int, " + ", ".join(f"{n} int" for n in names))
    # a context that also stands in other documents is not a toxic one
    once = found.groupBy("context").agg(*[F.min(c).alias(c) for c in ("toxic", *names)])
    forms = stage(once.select("toxic", F.posexplode(F.array(*names)).alias("kind", "form"))
                  .groupBy("kind", "form").agg(F.count(F.lit(1)).alias("contexts"), F.sum("toxic").alias("among")), "forms")
    out = [np.zeros(0, np.uint32)] * FEATURES
    for kind, number, usual in forms.groupBy("kind").agg(F.count(F.lit(1)), F.sum("among") / F.sum("contexts")).collect():
        # so many contexts that chance would hardly put them all into toxic documents for any word
        least = np.log(number) / -np.log(min(max(usual, 1e-6), 0.5))
        chosen = forms.where((F.col("kind") == kind) & (F.col("among") >= least) & (F.col("among") >= TOXIC_SHARE * F.col("contexts")))
        out[kind] = chosen.select("form").toArrow()["form"].to_numpy().view(np.uint32)
    return out


def _pieces(sample: DataFrame, toxic_forms: list[np.ndarray], length: int = 64) -> list[pa.Table]:
    """Short pieces of the texts with a tag for each word: those with a toxic word and as many others, or more."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, rows, place in _word_forms(batches):
            tags = np.any([np.isin(w, forms) for w, forms in zip(words, toxic_forms)], axis=0)
            tags &= part.column("toxic").to_numpy(zero_copy_only=False)[rows].astype(bool)
            features, begins = _features(words), np.flatnonzero(place % length == 0)
            ends = np.append(begins[1:], len(rows))
            yield pa.record_batch([
                pa.array([bool(tags[b:e].any()) for b, e in zip(begins, ends)], pa.bool_()),
                pa.array([features[:, b:e].tobytes() for b, e in zip(begins, ends)], pa.binary()),
                pa.array([tags[b:e].tobytes() for b, e in zip(begins, ends)], pa.binary())], ["hot", "features", "tags"])

    pieces = stage(sample.select("text", "toxic").mapInArrow(cut, "hot boolean, features binary, tags binary"), "pieces")
    hot = min(pieces.where("hot").count(), TRAINING_PIECES)
    mixed = lambda rows, most: rows.orderBy(F.xxhash64("features"), "features").limit(most).toArrow()
    return [mixed(pieces.where("hot"), hot), mixed(pieces.where("NOT hot"), min(max(1000, 2 * hot), TRAINING_PIECES))]


def _slopes(weights: np.ndarray, moves: np.ndarray, pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the pieces' log-likelihood in the weights and in the transitions."""
    tags = [np.frombuffer(t, bool) for t in pieces["tags"].to_pylist()]
    counts = np.array([len(t) for t in tags])
    features = np.concatenate([np.frombuffer(f, np.int32).reshape(FEATURES, -1) for f in pieces["features"].to_pylist()], axis=1)
    places = np.arange(counts.max())[:, None]
    inside = places < counts
    at = np.where(inside, np.cumsum(counts) - counts + places, 0)
    tags = np.where(inside, np.concatenate(tags)[at], 0.0)
    odds = np.where(inside, np.exp(np.clip(weights[features].sum(0), -30, 30))[at], 1.0)
    ahead, behind, *_ = _messages(odds, counts, np.exp(moves))
    chance = ahead * behind / (1 + ahead * behind)
    # a pair of neighbours: message up to the first, the move, the second with what follows it
    move, before, after, both = np.exp(moves), ahead[:-1], odds[1:] * behind[1:], inside[1:]
    pair = [[move[0, 0], move[0, 1] * after], [move[1, 0] * before, move[1, 1] * before * after]]
    total = pair[0][0] + pair[0][1] + pair[1][0] + pair[1][1]
    expected = np.array([[(cell / total)[both].sum() for cell in row] for row in pair])
    first, second = tags[:-1][both], tags[1:][both]
    seen = np.array([[((1 - first) * (1 - second)).sum(), ((1 - first) * second).sum()],
                     [(first * (1 - second)).sum(), (first * second).sum()]])
    wrong = np.zeros(counts.sum())
    wrong[at[inside]] = (tags - chance)[inside]
    return np.bincount(features.ravel(), np.tile(wrong, FEATURES), minlength=len(weights)), seen - expected


def _fit_field(pieces: list[pa.Table], rounds: int = 60, decay: float = 1e-3, together: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights by gradient steps with a step size per weight, ``together`` pieces in memory at a time."""
    parts = [table[i:i + together] for table in pieces for i in range(0, table.num_rows, together)]
    weights, moves = np.zeros(FEATURES << WEIGHT_BITS), np.zeros((2, 2))
    squares, move_squares = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        slope, move_slope = -decay * weights, -decay * moves
        for part in parts:
            more, move_more = _slopes(weights, moves, part)
            slope += more
            move_slope += move_more
        squares += slope ** 2
        move_squares += move_slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        moves += 0.5 * move_slope / np.sqrt(move_squares)
    return weights, moves


def _summary(chance: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: 1, the expected number of toxic words on a log scale, and their share."""
    expected = np.bincount(rows, chance, minlength=len(counts))
    return np.column_stack([np.ones(len(counts)), np.log(expected + 1e-3), np.sqrt(expected / np.maximum(counts, 1))])


def fit(sample: DataFrame) -> TaggerModel:
    """Fit the field on a table of texts and toxic (0 or 1).

    The executors hash the words and count them; the driver gets the forms of
    toxic words, ``TRAINING_PIECES`` short pieces of each kind at most and three
    numbers per text. Without texts, or with one label only, every score is near
    that label.
    """
    mean = sample.agg(F.avg("toxic")).first()[0]
    model = TaggerModel(np.zeros(FEATURES << WEIGHT_BITS, np.float32), np.zeros((2, 2)), np.array([-8.0, 0.0, 0.0]))
    if mean is None or mean in (0, 1):
        model.curve[0] = 8.0 if mean == 1 else -8.0
        return model
    pieces = _pieces(sample, _toxic_forms(sample))
    weights, model.transitions = _fit_field(pieces)
    model.weights = weights.astype(np.float32)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, rows, _ in _word_forms(batches):
            counts = np.bincount(rows, minlength=part.num_rows)
            chance = marginals(model.weights[_features(words)].sum(0), counts, model.transitions)
            yield pa.record_batch([part.column("toxic").cast(pa.float64()), *_summary(chance, rows, counts).T], ["toxic", "a", "b", "c"])

    table = sample.select("text", "toxic").mapInArrow(summaries, "toxic double, a double, b double, c double").toArrow()
    y, *x = (c.to_numpy() for c in table.columns)
    x, curve = np.column_stack(x), np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * curve)
    model.curve = curve
    return model


def score_words(texts: pa.Array, model: TaggerModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of a column of texts, the chance of each word to be toxic and the number of words of each text."""
    words, counts = _forms(texts)
    chance = marginals(model.weights[_features(words)].sum(0), counts, model.transitions)
    summary = _summary(chance, np.repeat(np.arange(len(counts)), counts), counts)
    return 1 / (1 + np.exp(-np.clip(summary @ model.curve, -30, 30))), chance, counts


def tag(texts: pa.Array, model: TaggerModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores and offending spans (code points, end exclusive) of a column of texts."""
    score, chance, counts = score_words(texts, model)
    spans: list[list[dict]] = [[] for _ in counts]
    ends, found = np.cumsum(counts), np.flatnonzero(chance >= 0.5)
    rows = np.searchsorted(ends, found, "right")
    for row in np.unique(rows):
        offending = set((found[rows == row] - (ends[row] - counts[row])).tolist())
        spans[row] = [{"start": m.start(), "end": m.end()}
                      for i, m in enumerate(_WORDS.finditer(texts[int(row)].as_py())) if i in offending]
    return score, spans


def scored(docs: DataFrame, model: TaggerModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and the offending spans.

    Null and empty texts have no words; they get the score of a text without
    toxic words. Repeated rows give repeated results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                score, spans = tag(part.column("text"), model)
                yield pa.record_batch([part.column("doc_id"), pa.array(score), pa.array(spans, kind)],
                                      ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> TaggerModel:
    """Fit on at most ``size`` labelled documents outside the held-out fifth, in the order of a hash of their id."""
    chosen = (
        labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return fit(stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores below 0.5, with all their columns; each row is judged by its own text."""
    model = fit_on_labels(docs, labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES)
        return pa.array(np.concatenate([np.zeros(0), *[score_words(p.column("text"), model)[0] for p in parts]]))

    return docs.where(score("text") < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, marked where its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
