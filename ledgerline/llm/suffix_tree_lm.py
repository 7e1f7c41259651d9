"""Score texts with a probabilistic suffix tree, and with a plain token model to compare it with.

The tree predicts the next byte of a text from the longest context it has kept, of at most ``LONGEST`` bytes. A
context is kept if its next bytes diverge enough from those of its own suffix: its count times the Kullback-
Leibler divergence must reach ``LEAST_GAIN``, in nats. That bar is the same for every corpus, so the tree grows
with what there is to learn from. A context's distribution is smoothed with that of its longest kept suffix, by
the number of different bytes it has seen.

The tree is never in one place. A window is a byte of the texts and the ``LONGEST`` before it, nearest first. Texts
travel in parts of a few megabytes. Each part asks once for the chance of every different window it has; windows whose
nearest ``HEAD`` bytes are the same meet in one group, which has all that is needed to work out their chances, apart
from those after fewer bytes: these are few and go to every task. The answers go back to the part's texts.

Texts are lower-cased (A-Z) and read as words between single spaces, then one end. The plain model gives each
token, the end included, the probability (c + 0.5) / (N + 0.5 (V + 1)), where c is the token's count in
training, N all counts and V the number of different tokens. A null text is empty: only the end.

All training texts are counted. The counts of the ``FREQUENT_TOKENS`` most frequent tokens go to every task; the others
are looked up by a join, in which none is frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import new_run_folder

LONGEST = 7  # with the next byte, a window fills 64 bits
LEAST_GAIN = 5.0
FREQUENT_TOKENS = 200_000
HEAD = 3
# A group of window heads for every so many bytes of text.
HEAD_WINDOWS = 4_000_000
END = b"\n"
# Bytes of text, or different windows, that a task takes at once.
_FLUSH_BYTES, _FLUSH_WINDOWS = 1 << 20, 2 << 20
# Bytes of text whose tokens are counted at once.
_COUNTED_BYTES = 4 << 20
# Texts that ask for their windows' chances together; the more, the fewer windows are asked for again.
_PART_BYTES = 12 << 20
# Answers are log10 chances in steps of this size.
_STEP = 2.0**-24
_MESSAGE = "part bigint, heads bigint, body binary, counts binary"


def _bodies(texts: pa.Array) -> list[bytes]:
    return [b" ".join((text or b"").lower().split()) + END for text in texts.cast(pa.binary()).to_pylist()]


def _tokens(bodies: list[bytes]) -> pa.ListArray:
    """Each text's tokens, the end included."""
    return pc.split_pattern(pa.array([body[:-1] + b" " + END if len(body) > 1 else END for body in bodies], pa.binary()), " ")


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, n) over the only column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _slices(batch, 0, _COUNTED_BYTES):
                found = _tokens(_bodies(piece.column(0))).flatten().value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["token", "n"])

    return texts.mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _windows(bodies: list[bytes], longest: int = LONGEST) -> np.ndarray:
    """Every byte of the texts, in order, as the last of a number that starts with the ``longest`` before it, nearest first."""
    start = END * longest + b" "
    data = np.frombuffer(b"".join(start + body for body in bodies), np.uint8)
    predicted = np.ones(len(data), bool)
    at = np.cumsum([0, *(len(start) + len(body) for body in bodies)])[:-1]
    for k in range(len(start)):
        predicted[at + k] = False
    packed = np.zeros(len(data) - longest, np.uint64 if longest > 3 else np.uint32)
    for k in (*reversed(range(longest)), longest):
        packed <<= 8
        packed |= data[k : len(data) - longest + k]
    return packed[predicted[longest:]]


def _without_farthest(ends: np.ndarray) -> np.ndarray:
    return (ends >> np.uint64(16) << np.uint64(8)) | (ends & np.uint64(255))


def _slices(batch: pa.RecordBatch, text: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    if len(ends):
        even = ends[-1] // max(1, round(ends[-1] / size)) + 1
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(ends // even)) + 1).tolist(), len(ends)]):
            yield batch.slice(start, end - start)


def _runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, and how often each occurs."""
    starts = np.flatnonzero(np.diff(ascending, prepend=~ascending[:1]))
    return ascending[starts], np.diff(starts, append=len(ascending))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and how often each occurs."""
    return _runs(np.sort(values))


def _added(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different values of all of ``found`` in ascending order with their summed counts; each array has a value once."""
    distinct, _ = _distinct(np.concatenate(found))
    total = np.zeros(len(distinct), np.int64)
    for values, n in zip(found, counts):
        total[np.searchsorted(distinct, values)] += n
    return distinct, total


def _windows_of(part: pa.RecordBatch, text: int, learnt: int) -> tuple[np.ndarray, np.ndarray]:
    """The part's different windows in ascending order, and how often each is in texts that ``learnt`` marks."""
    found, counts = [], []
    for piece in _slices(part, text, _FLUSH_BYTES):
        bodies = _bodies(piece.column(text))
        windows = _windows(bodies)
        own = _by_byte(piece.column(learnt), bodies)
        for marked in (False, True):
            distinct, n = _distinct(windows[own == marked])
            found.append(distinct)
            counts.append((n * marked).astype(np.int32))
    return _added(found, counts)


def _by_byte(learnt: pa.Array, bodies: list[bytes]) -> np.ndarray:
    return np.repeat(learnt.to_numpy(zero_copy_only=False), [len(body) for body in bodies])


def count_ends(texts: DataFrame) -> DataFrame:
    """(packed, n, met) over ``texts`` (text, learnt): how often each byte follows ``HEAD`` - 1 others in learnt texts, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _slices(batch, 0, _FLUSH_BYTES):
                bodies = _bodies(piece.column(0))
                ends = _windows(bodies, HEAD - 1)
                for learnt in (False, True):
                    packed, met = _distinct(ends[_by_byte(piece.column(1), bodies) == learnt])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (packed.astype(np.int64), met * learnt, met)], ["packed", "n", "met"])

    found = texts.mapInArrow(count, "packed bigint, n bigint, met bigint")
    return found.groupBy("packed").agg(F.sum("n").alias("n"), F.sum("met").alias("met"))


Known = tuple[np.ndarray, np.ndarray, np.ndarray]


def chances_of(ends: np.ndarray, n: np.ndarray, size: int, least_gain: float, shorter: Known | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The tree's probability of each end's last byte after its ``size`` others, and its plain share there.

    ``ends`` are different and ascending, with all that follow the same bytes. ``shorter`` has ends of ``HEAD`` - 1
    bytes and the next, with what this function returned for them; without it, ``ends`` must be complete.
    """
    if size == 0:
        return (n + 0.5) / (n.sum() + 128), n / max(n.sum(), 1)
    if shorter is not None and size == HEAD - 1:
        at = np.searchsorted(shorter[0], ends)
        return shorter[1][at], shorter[2][at]
    nearer = _without_farthest(ends)
    suffixes, _ = _distinct(nearer)
    suffix = np.searchsorted(suffixes, nearer)
    before, expected = (x[suffix] for x in chances_of(suffixes, np.bincount(suffix, n), size - 1, least_gain, shorter))
    starts = np.flatnonzero(np.diff(ends >> np.uint64(8), prepend=~ends[:1] >> np.uint64(8)))
    lengths = np.diff(starts, append=len(ends))
    over_context = lambda x: np.repeat(np.add.reduceat(x, starts), lengths)
    total, kinds = over_context(n), over_context((n > 0).astype(np.int64))
    share = n / np.maximum(total, 1)
    gain = np.zeros(len(ends))
    gain[n > 0] = n[n > 0] * np.log(share[n > 0] / expected[n > 0])
    kept = (total > 0) & (over_context(gain) >= least_gain)
    return np.where(kept, (n + kinds * before) / np.maximum(total + kinds, 1), before), share


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed with equal places of all of them together."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def group_starts(ends: np.ndarray, met: np.ndarray) -> np.ndarray:
    """The first window of each group but the first, for groups of about ``HEAD_WINDOWS`` windows.

    ``ends`` and ``met`` tell how often any ``HEAD`` bytes follow each other. Windows with the same head share a group.
    """
    # The last of these bytes is the nearest to the byte that follows them.
    heads = (ends & np.uint64(255)) << np.uint64(8 * (HEAD - 1)) | ends >> np.uint64(8)
    order = np.argsort(heads)
    before = np.cumsum(met[order]) - met[order]
    return heads[order][np.flatnonzero(np.diff(before // HEAD_WINDOWS)) + 1] << np.uint64(8 * (LONGEST + 1 - HEAD))


def _messages(rows: Iterable[tuple]) -> pa.RecordBatch:
    kinds = {"part": pa.int64(), "heads": pa.int64(), "body": pa.binary(), "counts": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds.values())], list(kinds))


def _together(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())
    return groupby(rows, lambda row: row[key])


def _asker(text: int, starts: np.ndarray):
    """Turns documents, whose last column says which are learnt from, into messages: a part's documents, and its windows by group."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _slices(batch, text, _PART_BYTES):
                windows, n = _windows_of(part, text, part.num_columns - 1)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
                    stream.write_batch(part)
                # Documents need no answer: theirs is a group of their own.
                rows = [(number, -1 - number, sink.getvalue().to_pybytes(), None)]
                for group, (start, end) in enumerate(pairwise([0, *np.searchsorted(windows, starts).tolist(), len(windows)])):
                    if start < end:
                        steps = np.diff(windows[start:end], prepend=np.uint64(0))
                        rows.append((number, group, (end - start).to_bytes(8, "big") + _pack(steps), _pack(n[start:end])))
                yield _messages(rows)
                number += 1

    return ask


def _windows_in(row: dict) -> np.ndarray:
    return np.cumsum(_unpack(row["body"][8:], int.from_bytes(row["body"][:8], "big")), dtype=np.uint64)


def _answerer(shorter: Broadcast, least_gain: float):
    """Answers each message of windows with the log10 of their chances."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in _together(batches, "heads"):
            if group < 0:
                yield from (_messages([tuple(row.values())]) for row in rows)
                continue
            asked = list(rows)
            found, counts = [], []
            for at, row in enumerate(asked, 1):
                found.append(_windows_in(row))
                counts.append(_unpack(row["counts"], len(found[-1])).view(np.int64))
                if sum(map(len, found[1:])) >= _FLUSH_WINDOWS or at == len(asked):
                    found, counts = ([x] for x in _added(found, counts))
            known = found[0]
            chances = np.round(np.log10(chances_of(known, counts[0], LONGEST, least_gain, shorter.value)[0]) / _STEP).astype(np.int32)
            for row in asked:
                answers = chances[np.searchsorted(known, _windows_in(row))]
                yield _messages([(row["part"], group, row["body"][:8] + pa.compress(answers.tobytes(), "zstd", asbytes=True), None)])

    return answer


class SuffixTree:
    """A tree small enough for memory; it defines the chances."""

    def __init__(self, rows: Iterable[tuple[int, int, int, int]]):
        """rows: size, context, next byte and count."""
        self.counts: dict[bytes, dict[int, int]] = {b"": {}}
        for size, context, byte, n in rows:
            self.counts.setdefault(context.to_bytes(size, "big"), {})[byte] = n
        self.totals = {context: sum(found.values()) for context, found in self.counts.items()}

    def chance(self, context: bytes, byte: int) -> float:
        while context not in self.counts:
            context = context[1:]
        found, total = self.counts[context], self.totals[context]
        if not context:
            return (found.get(byte, 0) + 0.5) / (total + 128)
        return (found.get(byte, 0) + len(found) * self.chance(context[1:], byte)) / (total + len(found))


def score_texts(documents: DataFrame, training: Column, text: str = "text", least_gain: float = LEAST_GAIN) -> DataFrame:
    """``documents`` with n_tokens, n_known, train_tokens, base_score and score.

    The rows for which ``training`` is true are learnt from. ``n_known`` counts the tokens that training has;
    ``base_score`` is the plain model's log10 probability of the text and ``score`` the suffix tree's.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "suffix-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    learnt = F.coalesce(training, F.lit(False))
    vocabulary = stored(count_tokens(documents.where(training).select(F.col(text).cast("binary"))), "vocabulary")
    size, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    head = spark.sparkContext.broadcast(vocabulary.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toArrow())
    below = log10(total + 0.5 * (size + 1))

    # At most as many as there are different sequences of HEAD bytes.
    short = count_ends(documents.select(F.col(text).cast("binary"), learnt)).orderBy("packed").toArrow()
    ends, n = short["packed"].to_numpy().view(np.uint64), short["n"].to_numpy()
    shorter = spark.sparkContext.broadcast((ends, *chances_of(ends, n, HEAD - 1, least_gain)) if len(ends) else None)
    starts = group_starts(ends, short["met"].to_numpy())

    at = documents.columns.index(text)
    others = [field for field in documents.schema if field.name != text]
    found = T.StructType([*others, T.StructField("_found", T.StructType.fromDDL(_FOUND))])
    asked = documents.select("*", learnt).mapInArrow(_asker(at, starts), _MESSAGE)
    answered = asked.repartition("heads").sortWithinPartitions("heads").mapInArrow(_answerer(shorter, least_gain), _MESSAGE)
    scored = answered.repartition("part").sortWithinPartitions("part", "heads").mapInArrow(_scorer(at, head, below), found)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("_row", F.explode("_found.rare").alias("token")).join(vocabulary, "token", "left")
    rare = rare.groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - below).alias("_base")
    )
    return (
        scored.join(rare, "_row", "left")
        .withColumn("n_tokens", F.col("_found.n_tokens"))
        .withColumn("n_known", F.col("_found.n_known") + F.coalesce("_known", F.lit(0)))
        .withColumn("train_tokens", F.lit(total).cast("long"))
        .withColumn("base_score", F.col("_found.base") + F.coalesce("_base", F.lit(0.0)))
        .withColumn("score", F.col("_found.score"))
        .drop("_row", "_found", "_known", "_base")
    )


# A Python worker keeps these from task to task.
@lru_cache(maxsize=1)
def _counts(head: Broadcast) -> tuple[pa.Array, np.ndarray]:
    return head.value["token"].combine_chunks(), head.value["n"].to_numpy()


_FOUND = "n_tokens bigint, n_known bigint, base double, rare array<binary>, score double"


def _judged(bodies: list[bytes], scores: np.ndarray, head: Broadcast, below: float) -> pa.StructArray:
    """The texts' tokens under the plain model, as far as they are frequent, beside their ``scores``."""
    known, n = _counts(head)
    tokens = _tokens(bodies)
    starts, flat = tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py(), tokens.flatten()
    place = pc.fill_null(pc.index_in(flat, value_set=known), -1).to_numpy()
    frequent = place >= 0
    chances = np.zeros(len(flat))
    chances[frequent] = np.log10(n[place[frequent]] + 0.5) - below
    n_tokens, n_known = np.diff(starts, append=len(flat)).astype(np.int64), np.add.reduceat(frequent, starts, dtype=np.int64)
    rare = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(n_tokens - n_known)]), pa.int32()), flat.filter(pa.array(~frequent)))
    columns = [pa.array(n_tokens), pa.array(n_known), pa.array(np.add.reduceat(chances, starts)), rare, pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base", "rare", "score"])


def _scorer(text: int, head: Broadcast, below: float):
    """Turns each part's documents and the answers to its windows, in order of their groups, into scored documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _together(batches, "part"):
            part = pa.ipc.open_stream(next(rows)["body"]).read_next_batch()
            answers = [pa.decompress(row["body"][8:], 4 * int.from_bytes(row["body"][:8], "big"), "zstd", asbytes=True) for row in rows]
            chances = np.frombuffer(b"".join(answers), np.int32)
            pieces = []
            for piece in _slices(part, text, _FLUSH_BYTES):
                windows = _windows(_bodies(piece.column(text)))
                order = np.argsort(windows)
                pieces.append((piece, order.astype(np.int32), *_runs(windows[order])))
            # In the order in which they were asked for.
            asked, _ = _distinct(np.concatenate([distinct for _, _, distinct, _ in pieces]))
            for piece, order, distinct, n in pieces:
                of_bytes = np.empty(len(order))
                of_bytes[order] = np.repeat(chances[np.searchsorted(asked, distinct)] * _STEP, n)
                bodies = _bodies(piece.column(text))
                scores = np.add.reduceat(of_bytes, np.cumsum([0, *(len(body) for body in bodies[:-1])]))
                others = [k for k in range(part.num_columns - 1) if k != text]
                names = [part.schema.names[k] for k in others]
                yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in others), _judged(bodies, scores, head, below)], [*names, "_found"])

    return score
