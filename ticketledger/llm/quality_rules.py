"""Rule-based quality filtering with thresholds that adapt to each language and source.

Every document gets a few structure measures.  Two fixed rules reject texts that
are too short or mostly repeat themselves.  All other limits are learnt: a
mergeable quantile sketch of each measure per language and source gives the
group's usual range, and a document far outside of it is rejected.  The smaller a group, the
more the limit of its language counts, and for a small language that of the whole table.  No source's limit
lies far above that of its language: otherwise a source full of bad documents would pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import with_own_names, written
from ticketledger.llm.words import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
ROWS_AT_ONCE = 500

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")
_SCHEMA = ", ".join(f"{name} long" for name in MEASURES)

#: Measures that are judged against the group.  Each can lie this much above the group's usual range, however alike
#: its documents are: so many occurrences in a document of median size, or characters for a mean word.
RATIOS = {
    "symbol_share": (16, "word_chars"),
    "dup_line_share": (4, "n_lines"),
    "repeat_share": (100, "n_words"),
    "shouted_share": (3, "n_lines"),
    "mean_word_chars": (2, None),
}

#: Documents that make a group's own limit count as much as that of the next larger group.
EVEN_ROWS = 20
#: How many times the limit of its language the limit of a source can be.
ABOVE_PARENT = 1.5


def repeated_words(column: pa.Array, window: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of words, and of words inside windows that occur at least twice in it."""
    words, bounds = word_hashes(column, fold_case=False)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = window_hashes(words, window) + row[: max(0, len(words) - window + 1)] * np.uint64(0xD1342543DE82EF95)
    inside = row[: len(keys)] == row[window - 1 :][: len(keys)]
    places = np.flatnonzero(inside)
    order = np.argsort(keys[places], kind="stable")
    ordered = keys[places][order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(ordered), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[places[order[twice]] + k] = True
    return counts, np.diff(np.concatenate([[0], np.cumsum(covered)])[bounds])


def text_measures(column: pa.Array) -> np.ndarray:
    """Per text: characters in words, symbols, lines equal to an earlier one, lines with a word, lines in capitals."""
    return np.array([_text_measures(text or "") for text in column.to_pylist()], np.int64).reshape(-1, 5)


def _text_measures(text: str) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
        sum(line.isupper() for line in lines),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            texts = batch.column(batch.num_columns - 1)
            words, repeats = repeated_words(texts)
            rest = text_measures(texts)
            found = [words, rest[:, 0], rest[:, 1], rest[:, 2], repeats, rest[:, 3], rest[:, 4]]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(x, pa.int64()) for x in found], [*batch.schema.names[:-1], *MEASURES]
            )


def measure_documents(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns of each row and the measures of its whole text (null: no words)."""
    names = [f"k{i}" for i in range(len(keys))]
    slim = docs.select(*(docs[key].alias(name) for key, name in zip(keys, names)), docs[text].alias("measured_text"))
    fields = ", ".join(f"{name} {slim.schema[name].dataType.simpleString()}" for name in names)
    measured = slim.mapInArrow(_measure, f"{fields}, {_SCHEMA}" if names else _SCHEMA)
    return measured.withColumnsRenamed(dict(zip(names, keys)))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def _with_ratios(measured: DataFrame) -> DataFrame:
    return measured.withColumns(
        {
            "symbol_share": _share("n_symbols", "word_chars"),
            "dup_line_share": _share("n_dup_lines", "n_lines"),
            "repeat_share": _share("n_repeat_words", "n_words"),
            "shouted_share": _share("n_shouted", "n_lines"),
            "mean_word_chars": _share("word_chars", "n_words"),
        }
    )


def adaptive_limits(measured: DataFrame, groups: list[str], middle: float = 0.5, high: float = 0.75, reach: float = 6.0) -> DataFrame:
    """One row per group with an upper limit for each ratio.

    The limit lies ``reach`` times the distance between the ``middle`` and the ``high``
    quantile above the latter, or the distance that ``RATIOS`` gives if that is more.  The same is done without
    the last of ``groups``, without the last two and so on up to the whole table.  A group's limit is a mean of
    its own and that of the next larger group; with more documents, its own weighs more.  Below the first of
    ``groups``, it is at most ``ABOVE_PARENT`` times the limit above.
    Sketches are built per map task and merged, so a group of any size costs each task a few
    kilobytes.
    """
    sizes = sorted({size for _, size in RATIOS.values() if size})
    sketches = measured.rollup(*groups).agg(
        F.grouping_id().alias("left_out"), F.count("*").alias("n_docs"), *(F.kll_sketch_agg_double(F.col(name).cast("double")).alias(name) for name in [*RATIOS, *sizes])
    )

    def quantile(name: str, at: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.col(name), F.lit(at))

    limits = []
    for name, (count, size) in RATIOS.items():
        least = F.lit(count) / F.greatest(quantile(size, 0.5), F.lit(1.0)) if size else F.lit(float(count))
        top = quantile(name, high)
        limits.append((top + F.greatest(reach * (top - quantile(name, middle)), least)).alias(f"{name}_limit"))
    levels = written(sketches.select(*groups, "left_out", "n_docs", *limits), "group-limits")

    def level(depth: int) -> DataFrame:
        return levels.where(F.col("left_out") == 2 ** (len(groups) - depth) - 1)

    names = [f"{name}_limit" for name in RATIOS]
    own_weight = F.col("n_docs") / (F.col("n_docs") + EVEN_ROWS)
    settled = level(0).select(*names)
    for depth in range(1, len(groups) + 1):
        above = settled.withColumnsRenamed({name: f"parent_{name}" for name in settled.columns})
        same = [F.col(group).eqNullSafe(F.col(f"parent_{group}")) for group in groups[: depth - 1]]
        joined = level(depth).join(above, same) if same else level(depth).crossJoin(above)
        blended = {name: own_weight * F.col(name) + (1 - own_weight) * F.col(f"parent_{name}") for name in names}
        if depth > 1:
            blended = {name: F.least(limit, ABOVE_PARENT * F.col(f"parent_{name}")) for name, limit in blended.items()}
        settled = joined.select(*groups[:depth], *(limit.alias(name) for name, limit in blended.items()))
    return settled


def _judge(measured: DataFrame, limits: DataFrame, groups: list[str], min_words: int, max_repeat_percent: int) -> DataFrame:
    limits = limits.withColumnsRenamed({group: f"limit_{group}" for group in groups})
    same_group = [F.col(group).eqNullSafe(F.col(f"limit_{group}")) for group in groups]
    within = F.lit(True)
    for name in RATIOS:
        within = within & (F.col(name) <= F.coalesce(F.col(f"{name}_limit"), F.lit(float("inf"))))
    judged = _with_failures(measured, min_words, max_repeat_percent).join(limits, same_group, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & within).drop(*(f"limit_{group}" for group in groups))


def _with_failures(measured: DataFrame, min_words: int, max_repeat_percent: int) -> DataFrame:
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return _with_ratios(measured).withColumn("base_failed", failed)


def judge_documents(
    docs: DataFrame,
    keys: list[str],
    text: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measures of every document and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words repeat.  ``kept``: not failed, and no ratio above its group's limit.  Null
    languages and sources form groups of their own; an empty table gives an empty result.
    """
    measured = written(measure_documents(docs, list(dict.fromkeys([*keys, *groups])), text), "measures")
    usual = _with_failures(measured, min_words, max_repeat_percent).where(~F.col("base_failed"))
    return _judge(measured, written(adaptive_limits(usual, list(groups)), "limits"), list(groups), min_words, max_repeat_percent)


def keep_documents(
    docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"), min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged.

    Texts are measured twice, for the limits and for the verdict, and never shuffled.
    """
    own, names = with_own_names(docs)
    of = {name: own_name for own_name, name in names.items()}
    groups = [of[group] for group in groups]
    usual = _with_failures(measure_documents(own, groups, of[text]), min_words, max_repeat_percent).where(~F.col("base_failed"))
    limits = written(adaptive_limits(usual, groups), "limits")
    judged = _judge(measure_documents(own, own.columns, of[text]), limits, groups, min_words, max_repeat_percent)
    return judged.where("kept").select(*(F.col(own_name).alias(name) for own_name, name in names.items()))
