"""Pack tokenised documents into training sequences with little padding.

Documents are cut into full sequences and one remainder each. The remainders
are packed by minimum bin slack: for each window, a subset-sum over the lengths
still to place finds the multiset that fills it closest to capacity. Lengths
are bounded by the capacity, so the plan works on their counts alone, however
many documents there are; pieces then look up their place by length and rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from cadence.operators.timeseries import bounded_broadcast
from cadence.session import materialize


#: Words whose ids a worker process remembers.
KNOWN_WORDS = 1_000_000
#: Bytes of text that one step turns into ids.
STEP_BYTES = 8_000_000


class WordTokens:
    """Token ids of texts, looked up by word.

    For tokenizers that lower-case, drop white space and split letters from
    other signs: the ids of a text are those of its words in order, so each new
    word is encoded once. A word of letters only skips the rules that cannot
    change it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks themselves run side by side
        self._whole, self._letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._letters.normalizer = normalizers.Lowercase()
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        # Lower case and normal forms can turn other letters into several characters, or into signs.
        plain = [w for w in words if w.isascii() and w.isalpha()]
        other = set(words).difference(plain)
        special = [w for w in other if "<|" in w]  # special tokens do not say which word they came from
        for word, encoded in zip(special, self._whole.encode_batch(special, add_special_tokens=False)):
            self._known[word] = np.array(encoded.ids, "<u4").tobytes()
        for tokenizer, group in ((self._letters, plain), (self._whole, list(other.difference(special)))):
            for start in range(0, len(group), 1000):
                some = group[start : start + 1000]
                encoded = tokenizer.encode_batch([some], is_pretokenized=True, add_special_tokens=False)[0]
                ids = np.array(encoded.ids, "<u4").tobytes()
                ends = (np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some))) * 4).tolist()
                self._known.update((word, ids[a:b]) for word, a, b in zip(some, [0, *ends], ends))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's begin, with the end as last entry."""
        # A full stop or comma after a letter is a word of its own: fewer different words to encode.
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,])", r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known.clear()
            new = words
        self._learn(new)
        parts = [self._known[w] for w in words]
        pool = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        at = coded.indices.to_numpy()
        own = sizes[at]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = pool[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], own)]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """One table of words for all tasks of a worker process."""
    return WordTokens(path)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the largest one in it, whose sum comes closest to ``capacity``.

    Bit s of a stage says that sum s can be reached with the lengths up to
    there; going back through the stages gives how often each length is used.
    """
    lengths = sorted(counts, reverse=True)
    first, limit = lengths[0], (1 << (capacity + 1)) - 1
    reached, stages = 1 << first, []
    for length in lengths:
        before, left, step = reached, min(counts[length] - (length == first), capacity // length), 1
        while left > 0:
            take = min(step, left)
            reached |= reached << take * length & limit
            left, step = left - take, step * 2
        stages.append((length, before))
        if reached >> capacity & 1:
            break
    total, used = reached.bit_length() - 1, {first: 1}
    for length, before in reversed(stages):
        while not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go.

    Returns rows ``(length, first rank, sequence, uses per sequence, offset)``,
    sorted, and the number of sequences. A fill is repeated while its lengths
    last, so there are at most as many fills as there are lengths.
    """
    counts, placed, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        used, offset = best_fill(counts, capacity), 0
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            rows.append((length, placed[length], sequence, n, offset))
            placed[length] += n * times
            counts[length] -= n * times
            offset += n * length
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts, NULL as empty, in runs of about STEP_BYTES; a longer text is part of one run."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        step = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // STEP_BYTES
        edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        for low, high in zip(edges, edges[1:]):
            yield batch.column(0).slice(low, high - low), texts.slice(low, high - low)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokens, ranks = word_tokens(path), np.zeros(capacity + 1, np.int64)
    end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"] + ["ids"] * with_ids
    for doc_ids, texts in _steps(batches):
        rows = []
        found, starts = tokens.ids(texts)
        for doc_id, low, high in zip(doc_ids.to_pylist(), starts.tolist(), starts[1:].tolist()):
            ids = found[low:high].tobytes() + end
            size = len(ids) // 4
            for start in range(0, size, capacity):
                piece = ids[4 * start : 4 * (start + capacity)]
                length = len(piece) // 4
                rows.append((doc_id, start, length, zlib.crc32(piece), size, part, int(ranks[length])) + (piece,) * with_ids)
                ranks[length] += 1
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look up sequence and offset of each piece by its length and its rank among pieces of that length."""
    for batch in batches:
        length, rank = (batch.column(i).to_numpy() for i in (batch.schema.get_field_index(n) for n in ("length", "rank")))
        at = np.empty(len(length), np.int64)
        for own in np.unique(length):
            low, high = np.searchsorted(plan[:, 0], [own, own + 1])
            mine = length == own
            at[mine] = low - 1 + np.searchsorted(plan[low:high, 1], rank[mine], "right")
        _, first, sequence, uses, offset = plan[at].T if len(at) else np.empty((5, 0), np.int64)
        nth = rank - first
        kept = [n for n in batch.schema.names if n != "rank"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index(n)) for n in kept]
            + [pa.array(sequence + nth // np.maximum(uses, 1)), pa.array(offset + nth % np.maximum(uses, 1) * length)],
            kept + ["sequence_id", "offset"])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Cut ``docs(doc_id, text)`` into pieces and place each in a sequence of at most ``capacity`` tokens.

    Every document ends with ``end_id``; a NULL or empty text is that id alone.
    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in tokens,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, and with ``with_ids`` the
    ids themselves. Repeated rows are packed as often as they occur; an empty
    table gives no pieces. The tokenizer file must exist on every node.
    """
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    ids = ", ids binary" * with_ids
    pieces = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            lambda batches: _pieces(batches, tokenizer_path, capacity, end_id, with_ids),
            f"{columns}, part long, rank long{ids}"))
    # Ranks run within a part; earlier parts' counts make them global without sorting the pieces.
    by_part = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    earlier = by_part.select(
        "length", "part",
        F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = packing_plan(counts, capacity)
    ranked = pieces.join(bounded_broadcast(earlier), ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(lambda batches: _placed(batches, plan), f"{columns}{ids}, sequence_id long, offset long")


def packed_sequences(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All of ``documents`` in sequences of 2,048 tokens of the lower-case word tokenizer."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
