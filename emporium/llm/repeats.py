"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import BASE, BYTE_VALUES, INVERSE, mix, powers
from emporium.llm.native import release, save, text_key

INDEX_BITS = np.uint64(32)
BATCH_ROWS = 50_000
NO_SPANS = "array<struct<start:bigint,end:bigint>>"


class Fingerprints:
    """64-bit hashes of any substring of a text, from running sums."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[values] * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Of every substring of one length, in order."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def window_runs(text: Fingerprints, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their most significant digit.

    The first digit of a window is the half-length substring with the least hash
    in it.  It depends on the window alone, so equal windows have equal digits
    at equal places, and windows next to each other mostly share it.  Returns
    (digit, rest, first, last, place): the digit's hash, a hash of all bytes that
    the run's windows cover, the first and last window start, and the digit's start.
    """
    half = length // 2
    hashes = text.all(half)
    order = (hashes >> INDEX_BITS << INDEX_BITS) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_minimum(order, length - half + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    place = place[first]
    return hashes[place], covered(text, length, first, last, place), first, last, place


def covered(text: Fingerprints, length: int, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashes of all bytes that runs of windows cover, and of where the digit lies in them."""
    return mix(text.of(first, last + length) ^ mix((place - first).astype(np.uint64)) + (last - first).astype(np.uint64))


def split_runs(
    text: Fingerprints, length: int, first: np.ndarray, last: np.ndarray, place: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Cut runs into short ones, at fixed distances from their digit.

    Equal windows lie in short runs with equal middles, the bytes that all
    windows between two cuts have in common.  Returns (run, digit, rest, first,
    last, place) with the number of the run that was cut and the middle's hash as digit.
    """
    width = max(length // 16, 1)
    low, high = (place - last) // width, (place - first) // width
    run = np.repeat(np.arange(len(first)), high - low + 1)
    cut = np.arange(len(run)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[run]
    place = place[run]
    end = place - cut * width  # the last window start between the two cuts
    middle = mix(text.of(end, end - width + 1 + length) + cut.astype(np.uint64))
    first, last = np.maximum(first[run], end - width + 1), np.minimum(last[run], end)
    return run, middle, covered(text, length, first, last, place), first, last, place


RUNS = "doc_id bigint, text_hash bigint, digit bigint, rest bigint, first bigint, last bigint, place bigint, alone boolean"


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """The runs of all windows of each text or, if it comes with ``runs``, these cut into short ones."""
    names = [column.split()[0] for column in RUNS.split(", ")]

    def runs_of(text: Fingerprints, known: list[dict] | None) -> tuple[np.ndarray, ...]:
        if known is None:
            found = window_runs(text, length)
            return *found, np.ones(len(found[0]), bool)
        run, *found = split_runs(text, length, *(np.array([r[name] for r in known]) for name in ("first", "last", "place")))
        return *found, np.array([r["alone"] for r in known])[run]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for row, text in enumerate(batch.column(2)):
                data = (text.as_py() or "").encode()
                if len(data) >= length:
                    known = batch.column(3)[row].as_py() if batch.num_columns > 3 else None
                    digit, rest, *others = runs_of(Fingerprints(data), known)
                    parts.append((np.full(len(digit), row), digit.view(np.int64), rest.view(np.int64), *others))
                    size += len(digit)
                if parts and (size > BATCH_ROWS or row == len(batch) - 1):
                    rows, *columns = map(np.concatenate, zip(*parts, strict=True))
                    ids = batch.select([0, 1]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, columns)], names=names)
                    parts, size = [], 0

    return documents.mapInArrow(runs, RUNS)


def _compare(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Repeated spans of runs that are equal as a whole, and what is left to compare.

    The second table lists per text one run of every kind among those with an
    equal digit that differ; ``alone`` marks runs whose windows have not been
    found twice yet.  Both tables are saved.
    """
    kinds = save(
        runs.groupBy("digit", "rest").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("doc_id", "text_hash", "first", "last", "place", "alone")).alias("one"),
        ),
        "run-kinds",
    )
    whole = save(
        runs.where("alone").join(kinds.where("n > 1").select("digit", "rest"), ["digit", "rest"]).select(
            "doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end")
        ),
        "whole-runs",
    )
    differing = kinds.groupBy("digit").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("digit")
    run = F.struct("one.first", "one.last", "one.place", (F.col("one.alone") & (F.col("n") == 1)).alias("alone"))
    listed = save(
        kinds.join(differing, "digit")
        .groupBy(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_hash"))
        .agg(F.collect_list(run).alias("runs")),
        "differing-runs",
    )
    release(kinds)
    return whole, listed


def _with_runs(texts: DataFrame, listed: DataFrame) -> DataFrame:
    return texts.join(
        listed, texts["doc_id"].eqNullSafe(listed["_id"]) & (texts["text_hash"] == listed["_hash"])
    ).select("doc_id", "text_hash", "text", "runs")


def _windows(documents: DataFrame, length: int) -> DataFrame:
    """All windows of the runs listed with each text, by their whole hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_id, text_hash, text, runs = (column[row].as_py() for column in batch.columns)
                text = Fingerprints(text.encode())
                sizes = np.array([run["last"] - run["first"] + 1 for run in runs])
                start = np.concatenate([np.arange(run["first"], run["last"] + 1) for run in runs])
                columns = {
                    "doc_id": pa.array([doc_id] * len(start), pa.int64()),
                    "text_hash": pa.array(np.full(len(start), text_hash)),
                    "whole": pa.array(text.of(start, start + length).view(np.int64)),
                    "start": pa.array(start),
                    "alone": pa.array(np.repeat([run["alone"] for run in runs], sizes)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(
        windows, "doc_id bigint, text_hash bigint, whole bigint, start bigint, alone boolean"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Maximal runs of covered bytes per document."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for found in batch.column(2).to_pylist():
                spans = np.array(sorted((span["start"], span["end"]) for span in found), np.int64)
                reach = np.maximum.accumulate(spans[:, 1])
                opens = np.append(True, spans[1:, 0] > reach[:-1])
                closes = np.append(opens[1:], True)
                merged.append([{"start": int(a), "end": int(b)} for a, b in zip(spans[opens, 0], reach[closes], strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(merged, kind)], names=["doc_id", "text_hash", "spans"]
            )

    grouped = spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return grouped.mapInArrow(merge, f"doc_id bigint, text_hash bigint, spans {NO_SPANS}")


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges covered by ``length``-byte strings that also start anywhere else.

    Sorts all windows by four digits, most significant first, and never deeper
    than the window; after each pass, groups of one are dropped.  The first pass
    sorts runs of neighbouring windows by their common digit, about one row per
    hundred bytes.  The second compares all that a run covers: equal runs are
    repeats as a whole.  Where runs with an equal digit differ, the third pass
    does the same with short pieces of them.  Only where these differ too, at the
    ends of a repeated passage, does the fourth pass sort single windows.

    Returns (doc_id, text_hash, spans) for documents with repeats; ``spans`` are
    maximal, sorted and end-exclusive.  Texts shorter than ``length`` and NULL
    texts have none; a repeated row repeats its whole text.
    """
    texts = documents.select("doc_id", text_key("text").alias("text_hash"), "text")
    all_runs = save(_runs(texts, length), "runs")
    common = save(all_runs.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digit"), "digits")
    runs = save(all_runs.join(common, "digit"), "runs")
    release(all_runs)
    release(common)
    whole, listed = _compare(runs, length)
    release(runs)
    texts = save(_with_runs(texts, listed).dropDuplicates(["doc_id", "text_hash"]), "differing-texts")
    release(listed)
    pieces = save(_runs(texts, length), "pieces")
    whole_pieces, listed = _compare(pieces, length)
    release(pieces)
    windows = save(_windows(_with_runs(texts.drop("runs"), listed), length), "windows")
    release(texts)
    release(listed)
    twice = windows.groupBy("whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("whole")
    single = windows.where("alone").join(twice, "whole").select(
        "doc_id", "text_hash", "start", (F.col("start") + length).alias("end")
    )
    return _merged(whole.union(whole_pieces).union(single))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut all repeated spans out of the texts' UTF-8 bytes.

    Keeps the columns of ``documents`` and adds ``spans`` and ``kept``, the
    remaining bytes, which may begin or end inside a character; input columns of
    these names are replaced.
    """
    spans = repeated_spans(documents, length).toDF("__id", "__hash", "__spans")
    data = F.coalesce("text", F.lit("")).cast("binary")
    joined = documents.join(
        spans, documents["doc_id"].eqNullSafe(spans["__id"]) & (text_key("text") == spans["__hash"]), "left"
    )
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("__spans", lambda s: s["end"]))
    ends = F.concat(F.transform("__spans", lambda s: s["start"]), F.array(F.octet_length(data).cast("long")))
    rest = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.hex(
        F.substring(data, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int"))))
    return joined.withColumns({
        "kept": F.when(F.col("__spans").isNull(), data).otherwise(F.unhex(F.array_join(rest, ""))),
        "spans": F.coalesce("__spans", F.array().cast(NO_SPANS)),
    }).drop("__id", "__hash", "__spans")
