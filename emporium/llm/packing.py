"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import save
from emporium.llm.numbering import number_within

CACHED_WORDS = 1_000_000
MARK = " \0 "  # between new words that are encoded together
#: White space to Python's str.split, but not to tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")


def split_text(text: str) -> list[str]:
    """The runs between what a tokenizer takes as white space."""
    return WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordTokenizer:
    """Token ids of whole texts, as little-endian bytes.

    The tokenizer never joins what white space separates, so each word is
    encoded once and remembered; the memory is emptied when it is full.
    """

    def __init__(self, path: str, id_type: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = id_type
        self.known: dict[str, bytes] = {}
        self.mark = self._ids(MARK)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_text(text) for text in texts]
        words = set().union(*split)
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(words)
        for i in range(0, len(new), 200):
            part = new[i : i + 200]
            self.known.update(zip(part, self._encode_words(part), strict=True))
        return [self._joined(words) for words in split]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.id_type)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """All words as one text, which takes less time; one by one where the marks can't be told from words."""
        if len(self.mark) == 1:
            ids = self._ids(MARK.join(words))
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(words) - 1:
                data, size = ids.tobytes(), ids.itemsize
                starts, ends = [0, *((marks + 1) * size).tolist()], [*(marks * size).tolist(), len(data)]
                return [data[start:end] for start, end in zip(starts, ends, strict=True)]
        return [self._ids(word).tobytes() for word in words]

    def _joined(self, words: list[str]) -> bytes:
        if len(words) < 2:
            return b"".join(self.known[word] for word in words)
        return b"".join(itemgetter(*words)(self.known))  # one call for all lookups


def word_tokenizer(path: str, id_type: str) -> WordTokenizer:
    """One tokenizer per Python worker, which remembers its words from task to task.

    Every task gets its own copy of this module, so the tokenizers are kept with
    the package that all tasks of a worker import.
    """
    import tokenizers

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    kept = vars(tokenizers).setdefault("word_tokenizers", {})
    if (path, id_type) not in kept:
        kept[path, id_type] = WordTokenizer(path, id_type)
    return kept[path, id_type]


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, id_bytes: int = 4) -> DataFrame:
    """Tokenise each document and cut it into pieces of at most ``capacity`` ids.

    Every document, also a NULL or empty one, ends with ``end_id``.  Returns
    (doc_id, start, length, doc_tokens, ids), ids as little-endian
    numbers of ``id_bytes`` bytes; 2 are enough for vocabularies of up to 65,536.  The tokenizer's file must lie at the same path on every machine.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path, f"<u{id_bytes}"), np.array([end_id], f"<u{id_bytes}").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                texts = pc.fill_null(part.column(1), "").to_pylist()
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts), strict=True):
                    ids += end
                    total = len(ids) // id_bytes
                    for start in range(0, total, capacity):
                        piece = ids[id_bytes * start : id_bytes * (start + capacity)]
                        rows.append((doc_id, start, len(piece) // id_bytes, total, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def fullest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths to take, no more than there are of each, that fill ``room`` best.

    Bit s of ``reach`` says whether some choice adds up to s.  Each length is
    added in groups of 1, 2, 4, ... copies; walking back through the saved
    bitsets finds the copies used.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        copies, group = min(counts[length], room // length), 1
        while copies > 0:
            group = min(group, copies)
            steps.append((length, group, reach))
            reach |= (reach << (length * group)) & mask
            copies -= group
            group *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * group
            total -= length * group
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths per sequence, each with the number of sequences it fills.

    Minimum bin slack: the longest length left opens a sequence and the others
    fill what remains as closely as possible.  A pattern is repeated as often as
    the counts allow, so the work depends on the number of different lengths,
    not on the number of pieces.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        fill = fullest_fill({length: n for length, n in left.items() if n and length <= capacity - longest}, capacity - longest)
        left[longest] += 1
        pattern = dict(Counter([longest, *fill]))
        times = min(left[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.append((pattern, times))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``length`` must be between 1 and ``capacity``.  Only the counts of the
    lengths, at most ``capacity`` numbers, reach the driver, and the plan made
    from them goes to the tasks.  Pieces of one length are interchangeable: each
    gets a number among them, and the plan says which sequence that number fills.
    An empty table gives an empty table.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = save(
        pieces.select(*columns).withColumn("__draw", F.xxhash64(F.monotonically_increasing_id())), "pieces"
    )
    counts = {row[0]: row[1] for row in pieces.groupBy("length").agg(F.count(F.lit(1))).collect()}
    spans: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    used, sequences = dict.fromkeys(counts, 0), 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            spans[length].append((used[length], sequences, copies, offset))
            used[length] += copies * times
            offset += copies * length
        sequences += times
    table = {length: np.array(rows, np.int64).T for length, rows in spans.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "__rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for one in np.unique(length):
                at = np.flatnonzero(length == one)
                first, start, copies, base = table[int(one)]
                k = np.searchsorted(first, rank[at], side="right") - 1
                n = rank[at] - first[k]
                sequence[at] = start[k] + n // copies[k]
                offset[at] = base[k] + n % copies[k] * one
            kept = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    ranked = number_within(pieces, "length", "__draw", "__rank").select(*columns, "__rank")
    schema = ranked.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
