"""An n-gram language model in a compact trie, trained and applied on the cluster.

The first level holds the hashes of all words.  In each deeper level the n-grams are sorted by
their context, the n-gram of the level above without its last word, so a context's words lie side
by side.  A file holds a range of contexts: pointers to where each context starts, and the
positions of the last words in the first level, counted on from the context before.  Both
only grow, so both are Elias-Fano sequences.  A word is looked up among those of its context.
A very frequent context is split over several files by the word.

The probability of a word mixes the relative frequencies of all orders.  How much a context
leaves to the shorter one is the share of n-grams seen once among contexts about as frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.llm.elias_fano import EliasFano, encode
from ticketledger.llm.shared_files import map_arrays, write_arrays
from ticketledger.llm.tables import runs
from ticketledger.llm.words import word_hashes
from ticketledger.session import new_work_dir

END = np.uint64(0x2545F4914F6CDD1D)
#: Steps of a stored probability, per power of ten.
STEPS = 2000
HELD_KEYS = 1 << 20
#: Training tokens, and for single words bytes of text, for each file: one fits a task however large the corpus is.
FILE_TOKENS = 2_000_000
FILE_BYTES = 1 << 25
#: Files that a worker keeps open.
OPEN_FILES = 64
ROWS_AT_ONCE = 2000
#: Above all hashes of words.
ALL_WORDS = 1 << 63
ALL_KEYS = (1 << 64) - 1
COUNTED = "part int, keys binary, counts binary"


class NgramFile:
    """The n-grams of a range of contexts."""

    def __init__(self, path: str) -> None:
        arrays = map_arrays(path)
        self.pointers, self.words = (EliasFano({name: arrays[f"{kind}_{name}"] for name in ("shape", "low", "high", "gaps")}) for kind in ("pointer", "word"))
        self.counts = arrays["counts"]

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Positions of n-grams sorted by context; -1 where there is none."""
        out = np.full(len(context), -1)
        mine = np.flatnonzero(context + np.uint64(1) < self.pointers.count)
        first, back = _starts_of_runs(context[mine])
        asked = context[mine][first].astype(np.int64)
        begin, end = self.pointers.get(np.concatenate([asked, asked + 1])).astype(np.int64).reshape(2, -1)
        before = np.where(begin > 0, self.words.get(np.maximum(begin - 1, 0)), np.uint64(0))
        at, equal = self.words.successor(before[back] + word[mine] + np.uint64(1))
        found = equal & (at < end[back])
        out[mine[found]] = at[found]
        return out

    def contexts(self) -> np.ndarray:
        """The context of every n-gram."""
        return np.repeat(np.arange(self.pointers.count - 1), np.diff(self.pointers.get(np.arange(self.pointers.count)).astype(np.int64)))


def _ngram_arrays(context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a file, from n-grams sorted by context and word."""
    pointers = np.searchsorted(context, np.arange(int(context[-1]) + 2, dtype=np.uint64)).astype(np.uint64)
    last = np.flatnonzero(context[1:] != context[:-1])
    before = np.zeros(len(word), np.uint64)
    before[last + 1] = word[last] + np.uint64(1)
    words = word + np.uint64(1) + np.cumsum(before, dtype=np.uint64)
    parts = {"pointer": encode(pointers), "word": encode(words)}
    return {f"{kind}_{name}": array for kind, arrays in parts.items() for name, array in arrays.items()} | {"counts": counts.astype(np.min_scalar_type(int(counts.max())))}


@lru_cache(maxsize=OPEN_FILES)
def _open(path: str) -> NgramFile:
    return NgramFile(path)


@lru_cache(maxsize=OPEN_FILES)
def _open_shares(path: str) -> np.ndarray:
    return map_arrays(path)["share"]


def _starts_of_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of sorted columns change, and for each row the number of its run."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _sorted_runs(context: np.ndarray, word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by context and word (all below ``width``), where in it new n-grams start, and each place's run."""
    if len(context) and (int(context.max()) + 1) * width <= 1 << 64:
        keys = context * np.uint64(width & ALL_KEYS) + word
        order = np.argsort(keys)
        return order, *_starts_of_runs(keys[order])
    order = np.lexsort((word, context))
    return order, *_starts_of_runs(context[order], word[order])


@dataclass
class Level:
    """The n-grams of one order.  File i starts with the context ``contexts[i]`` and the word ``words[i]``.

    ``width``: above all words.  ``starts``: the position of each file's first n-gram in the level, and the
    level's size.  ``paths`` and ``shares``: the n-grams and their probabilities; files without n-grams have none.
    """

    contexts: np.ndarray
    words: np.ndarray
    width: int
    paths: dict[int, str] = field(default_factory=dict)
    shares: dict[int, str] = field(default_factory=dict)
    starts: np.ndarray | None = None
    backoff: np.ndarray | None = None

    def keys(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The file of each n-gram, and its key there, in the order of contexts and words."""
        low, high = (np.searchsorted(self.contexts, context, side) for side in ("left", "right"))
        # Contexts that start a file, or fill several, are told apart by the word.
        split = np.flatnonzero(low < high)
        while len(split):
            middle = (low[split] + high[split]) // 2
            later = self.words[middle] <= word[split]
            low[split[later]] = middle[later] + 1
            high[split[~later]] = middle[~later]
            split = split[low[split] < high[split]]
        part = low - 1
        return part.astype(np.int32), (context - self.contexts[part]) * np.uint64(self.width) + word

    def find(self, context: np.ndarray, word: np.ndarray, *fields: str) -> tuple[np.ndarray, ...]:
        """Positions of the n-grams (-1: not there), and their values of the named arrays (0: not there)."""
        order, first, run = _sorted_runs(context, word, self.width)
        context, word = context[order[first]], word[order[first]]
        cuts = np.searchsorted(self.keys(context, word)[0], np.arange(len(self.contexts) + 1))
        out = [np.full(len(first), -1), *(np.zeros(len(first), np.int64) for _ in fields)]
        for i, path in self.paths.items():
            start, end = cuts[i], cuts[i + 1]
            if start < end:
                at = _open(path).find(context[start:end] - self.contexts[i], word[start:end])
                found = np.flatnonzero(at >= 0)
                out[0][start + found] = at[found] + self.starts[i]
                for values, name in zip(out[1:], fields):
                    values[start + found] = (_open_shares(self.shares[i]) if name == "share" else _open(path).counts)[at[found]]
        back = np.empty(len(order), np.int64)
        back[order] = run
        return tuple(values[back] for values in out)

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """The counts of the n-grams at these sorted positions."""
        out, cuts = np.zeros(len(positions), np.int64), np.searchsorted(positions, self.starts)
        for i, path in self.paths.items():
            if cuts[i] < cuts[i + 1]:
                out[cuts[i] : cuts[i + 1]] = _open(path).counts[positions[cuts[i] : cuts[i + 1]] - self.starts[i]]
        return out


@dataclass
class NgramModel:
    """``tokens``: number of training tokens; ``types``: of different ones, the end of a text included."""

    tokens: int = 0
    types: int = 0
    levels: list[Level] = field(default_factory=list)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text starts."""
    words, bounds = word_hashes(texts)
    starts = bounds + np.arange(len(bounds))
    tokens = np.full(starts[-1], END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[starts[1:] - 1] = False
    tokens[is_word] = words >> np.uint64(1)
    return tokens, starts


class Walk:
    """The n-grams that end at each token of some texts, found order by order.

    A text starts in the context of an end.  ``places`` are the tokens whose word and context are known;
    ``context``: positions of the contexts in the level above, -1 where unknown.
    """

    def __init__(self, model: NgramModel, tokens: np.ndarray, starts: np.ndarray) -> None:
        self.model, self.starts, self.order = model, starts[:-1], 1
        # The end is looked up with the words: every text has one.
        self.words, self.counts = model.levels[0].find(np.zeros(len(tokens), np.uint64), tokens, "counts")
        ends = starts[1:] - 1
        self.end_count = int(self.counts[ends[0]]) if len(ends) else 0
        self._enter(self.words, int(self.words[ends[0]]) if len(ends) else -1)

    def _enter(self, found: np.ndarray, first: int) -> None:
        self.context = np.concatenate([[first], found[:-1]])[: len(found)]
        self.context[self.starts] = first
        self.places = np.flatnonzero((self.context >= 0) & (self.words >= 0))
        self.order += 1

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Context and word at ``places``."""
        return self.context[self.places].astype(np.uint64), self.words[self.places].astype(np.uint64)

    def step(self, *fields: str) -> tuple[np.ndarray, ...]:
        """Look up the n-grams in the model's level of this order, and go on to the next order."""
        out = self.model.levels[self.order - 1].find(*self.ngrams(), *fields)
        here = np.full(len(self.words), -1, np.int64)
        here[self.places] = out[0]
        self._enter(here, -1)
        return out


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their distances, all first bytes first: most are zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def _sum_equal(context: np.ndarray, word: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and the sums of their counts."""
    order, first, _ = _sorted_runs(context, word, width)
    return context[order[first]], word[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def _count_ngrams(texts: DataFrame, ngrams_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], level: Level) -> DataFrame:
    """Counts of the texts' n-grams: each row has some of one file's keys, sorted, and their counts.

    Each map task sums equal n-grams before they are shuffled, as packed arrays.
    """

    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        context, word, counts = _sum_equal(*map(np.concatenate, zip(*held)), level.width)
        part, keys = level.keys(context, word)
        first, _ = _starts_of_runs(part)
        bounds = list(zip(first, [*first[1:], len(part)]))
        columns = [pa.array(part[first], pa.int32()), pa.array([_pack(keys[a:b]) for a, b in bounds], pa.binary()), pa.array([counts[a:b].astype("<u4").tobytes() for a, b in bounds], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                context, word = ngrams_of(*text_tokens(whole.column(0).slice(at, ROWS_AT_ONCE)))
                held.append(_sum_equal(context, word, np.ones(len(word), np.int64), level.width))
                if sum(len(counts) for *_, counts in held) > HELD_KEYS:
                    yield pack(held)
                    held = []
        if held:
            yield pack(held)

    return texts.mapInArrow(count, COUNTED)


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _write_level(counted: DataFrame, level: Level, above: Level | None, folder: str, file_tokens: int) -> tuple[Level, int, list[tuple[int, float]]]:
    """Write the level's files.  Also return the sum of counts, and where the next level's files start.

    Each file of the next level takes n-grams whose contexts have about ``file_tokens`` occurrences: such a start
    is a context and the share of all words that come before it there.
    """
    kinds = 64

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["part"]):
            part = rows.column("part")[0].as_py()
            keys = np.concatenate([_unpack(x.as_py()) for x in rows.column("keys")])
            counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in rows.column("counts")]).astype(np.int64)
            _, keys, counts = _sum_equal(np.zeros(len(keys), np.uint64), keys, counts, ALL_KEYS + 1)
            context, word = np.divmod(keys, np.uint64(level.width))
            once, total = np.zeros(kinds), np.zeros(kinds)
            if above:
                kind = _frequency_class(_context_counts(above, context.astype(np.int64) + int(level.contexts[part])))
                once, total = np.bincount(kind, counts == 1, kinds), np.bincount(kind, counts, kinds)
            ends = np.cumsum(counts)
            files = max(1, round(int(ends[-1]) / file_tokens))
            goals = np.arange(files) * int(ends[-1]) // files
            at = np.searchsorted(ends, goals, "right")
            row = {
                "part": part, "path": write_arrays(folder, f"ngrams-{part:05d}", _ngram_arrays(context, word, counts)), "size": len(keys), "total": int(ends[-1]),
                "at": at.tolist(), "inside": ((goals - ends[at] + counts[at]) / counts[at]).tolist(), "once": once.tolist(), "seen": total.tolist(),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "part long, path string, size long, total long, at array<long>, inside array<double>, once array<double>, seen array<double>"
    files = sorted(counted.repartition(len(level.contexts), "part").sortWithinPartitions("part").mapInArrow(write, schema).collect())
    sizes = np.zeros(len(level.contexts), np.int64)
    once, seen = np.zeros(kinds), np.zeros(kinds)
    for row in files:
        sizes[row.part] = row.size
        once, seen = once + row.once, seen + row.seen
    starts = np.concatenate([[0], np.cumsum(sizes)])
    cuts = [(int(starts[row.part]) + at, inside) for row in files for at, inside in zip(row["at"], row.inside)]
    done = Level(level.contexts, level.words, level.width, {row.part: row.path for row in files}, {}, starts, (once + 1) / (seen + 2))
    return done, sum(row.total for row in files), cuts


def _context_counts(above: Level, contexts: np.ndarray) -> np.ndarray:
    first, run = _starts_of_runs(contexts)
    return above.counts(contexts[first])[run]


def _write_shares(spark: SparkSession, level: Level, above: Level, folder: str) -> dict[int, str]:
    """Write the quantised probabilities of a level's n-grams, one file for each of its files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in filter(level.paths.__contains__, batch.column(0).to_pylist()):
                ngrams = _open(level.paths[part])
                context = _context_counts(above, ngrams.contexts() + int(level.contexts[part]))
                share = (1 - level.backoff[_frequency_class(context)]) * ngrams.counts / context
                steps = np.clip(np.rint(-np.log10(np.maximum(share, 1e-30)) * STEPS), 0, 2**16 - 1).astype(np.uint16)
                yield pa.RecordBatch.from_pylist([{"part": part, "path": write_arrays(folder, f"shares-{part:05d}", {"share": steps})}])

    parts = spark.range(0, len(level.contexts), 1, len(level.contexts))
    return dict(parts.mapInArrow(write, "part long, path string").collect())


def train_model(texts: DataFrame, order: int = 3, file_tokens: int = FILE_TOKENS) -> NgramModel:
    """Count all n-grams up to ``order`` in the text column of ``texts`` and store the model's files.

    They lie in the cluster's shared folder and grow with the number of different n-grams.  Null texts are
    empty, repeated texts count each time, and an empty table gives a model that knows no word.
    """
    texts = texts.select(F.col(texts.columns[0]).alias("text"))
    folder = new_work_dir(texts.sparkSession, "ngram-model")
    files = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    hashes = np.array([ALL_WORDS * i // files for i in range(files)], np.uint64)
    level = Level(np.zeros(files, np.uint64), hashes, ALL_WORDS)
    counted = _count_ngrams(texts, lambda tokens, _: (np.zeros(len(tokens), np.uint64), tokens), level)
    words, tokens, cuts = _write_level(counted, level, None, folder, file_tokens)
    if not tokens:
        return NgramModel()
    model = NgramModel(tokens, int(words.starts[-1]), [words])
    while len(model.levels) < order and cuts:
        level = Level(np.array([at for at, _ in cuts], np.uint64), np.array([int(inside * model.types) for _, inside in cuts], np.uint64), model.types)
        level, _, cuts = _write_level(_count_ngrams(texts, _next_ngrams(model), level), level, model.levels[-1], folder, file_tokens)
        level.shares = _write_shares(texts.sparkSession, level, model.levels[-1], folder)
        model = NgramModel(tokens, model.types, [*model.levels, level])
    return model


def _next_ngrams(model: NgramModel) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the n-grams of texts that are one word longer than the model's."""

    def ngrams_of(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        walk = Walk(model, tokens, starts)
        while walk.order <= len(model.levels):
            walk.step()
        return walk.ngrams()

    return ngrams_of


def token_scores(model: NgramModel, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's count in training and its log10 probability after the tokens before it."""
    if not model.levels:
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
    walk = Walk(model, tokens, starts)
    probability = (walk.counts + 1) / (model.tokens + model.types + 1)
    above = walk.counts
    for level in model.levels[1:]:
        # The context of a token is the n-gram that ends at the token before it.
        context = np.concatenate([[0], above[:-1]])[: len(above)]
        if walk.order == 2:
            context[starts[:-1]] = walk.end_count
        # A known context leaves its backoff share to the shorter one, whether or not the word is known.
        known, places = np.flatnonzero(walk.context >= 0), walk.places
        probability[known] *= level.backoff[_frequency_class(context[known])]
        at, steps, counts = walk.step("share", "counts")
        probability[places] += np.where(at >= 0, 10.0 ** (-steps / STEPS), 0.0)
        above = np.zeros(len(tokens), np.int64)
        above[places] = counts
    return walk.counts, np.log10(probability)


def score_texts(docs: DataFrame, model: NgramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_tokens``, ``n_known``, ``base_score`` (single words only) and ``score``.

    Scores are log10 probabilities of the whole text with its end.  A null text is empty,
    and repeated keys are rows of their own.  Other columns are not used.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                tokens, starts = text_tokens(batch.column(1))
                counts, scores = token_scores(model, tokens, starts)
                base = np.log10((counts + 1) / (model.tokens + model.types + 1))
                sums = [np.add.reduceat(values, starts[:-1]) for values in ((counts > 0).astype(np.int64), base, scores)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(starts)), *map(pa.array, sums)], ["key", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    scored = slim.mapInArrow(score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("key", key)
