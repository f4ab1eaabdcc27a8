"""Pack tokenised documents into fixed windows with little padding.

Documents are cut at multiples of the window, which leaves one shorter piece
each.  The histogram of piece lengths, of fixed size at any scale, decides how
pieces share windows: non-negative least squares finds how often each shallow
combination of lengths should repeat, and a greedy pass packs what rounding
leaves.  Pieces then find their window by their rank within their length class.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import stored, text_or_empty

WINDOW = 2048
CLASS_WIDTH = 8  # lengths are planned in steps of this many tokens
END_ID = 1
PART = 1_000_000  # bytes of text whose repeated words are encoded once; bounds a worker's memory

# How the byte-level vocabulary splits a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that are white space or may begin it; a space before any other byte starts a new word.
MAYBE_WHITE = np.isin(np.arange(256), [*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3])

# White space so long that the pattern above would give up.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    """Token ids as little-endian 32-bit numbers, from a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.special = tuple(special)
        self.sizes = np.zeros(1 + max([*ranks.values(), *special.values()]), np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.library = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _encode(self, text: str, special: frozenset[str]) -> np.ndarray:
        ids, done = [], 0
        for run in LONG_RUN.finditer(text):
            # The last character of a run can belong to the next word; the others are one piece.
            end = run.end() - (run.end() < len(text))
            ids.append(self._short_runs(text[done:run.start()], special))
            ids.append(self.library._encode_single_piece(text[run.start():end]))
            done = end
        return np.concatenate([*ids, self._short_runs(text[done:], special)]).astype("<u4")

    def _short_runs(self, text: str, special: frozenset[str]) -> np.ndarray:
        return self.library.encode_to_numpy(text, allowed_special=special, disallowed_special=())

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self._encode(text, frozenset(self.special)).tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; a word that occurs many times in them is encoded once."""
        raw = [text.encode() for text in texts]
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~MAYBE_WHITE[data[1:]]
        cut[ends[1:] - 1] = False  # what follows belongs to the next text
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                cut[ends[i]:ends[i + 1]] = False
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        words = _binary(bounds, data)

        # The first word of a text, or a whole text with special tokens, need not start with a space: each stands alone.
        begins = np.searchsorted(bounds, ends)
        alone = np.zeros(len(words) + 1, bool)
        alone[begins] = True
        alone = alone[:-1]
        single = [self.encode(word.decode()) for word in words.filter(pa.array(alone)).to_pylist()]
        # All others do, so they stay apart when joined.
        others = words.filter(pa.array(~alone)).dictionary_encode()
        joined, word_ends = _joined(others.dictionary)
        ids = self._encode(joined.decode(), frozenset())
        known = _binary(4 * np.searchsorted(np.cumsum(self.sizes[ids]), word_ends, "right"), ids)

        codes = np.empty(len(words), np.int64)
        codes[~alone] = others.indices.to_numpy()
        codes[alone] = len(known) + np.arange(len(single))
        found, places = _joined(pa.concat_arrays([known, pa.array(single, pa.binary())]).take(pa.array(codes)))
        return [found[a:b] for a, b in pairwise(places[begins])]


def _binary(bounds: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between neighbouring bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _joined(values: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """All values one after another, and the bounds between them."""
    bounds = np.zeros(len(values) + 1, np.int64)
    np.cumsum(pc.binary_length(values).to_numpy(), out=bounds[1:])
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0].as_py(), bounds


@lru_cache(maxsize=2)
def token_ids(vocabulary: str) -> TokenIds:
    return TokenIds(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: all columns of ``docs`` but the text, and ``start``, ``length``, ``ids``, ``doc_tokens``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Every document ends
    with ``end_id``, so a null or empty text still gives one piece of one token.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokens = token_ids(vocabulary)
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // PART
        firsts = np.flatnonzero(np.diff(part, prepend=-1))
        parts = (tokens.encode_all(texts[a:b].to_pylist()) for a, b in pairwise([*firsts, len(texts)]))
        return pa.chunked_array([pa.array([ids + end for ids in part], pa.binary()) for part in parts], pa.binary()).combine_chunks()

    whole = docs.withColumn("_ids", encode(text_or_empty())).drop("text", "start", "length", "ids", "doc_tokens")
    whole = whole.withColumn("doc_tokens", (F.octet_length("_ids") / 4).cast("long"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long")))
    pieces = whole.withColumn("start", starts)
    pieces = pieces.withColumn("length", F.least(F.lit(window).cast("long"), F.col("doc_tokens") - F.col("start")))
    first = (F.col("start") * 4 + 1).cast("int")
    return pieces.withColumn("ids", F.substring("_ids", first, F.lit(window * 4))).drop("_ids")


def solve_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative least squares by the active-set method: repeats >= 0 with patterns @ repeats near counts."""
    repeats, active = np.zeros(patterns.shape[1]), np.zeros(patterns.shape[1], bool)
    for _ in range(rounds):
        gain = patterns.T @ (counts - patterns @ repeats)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * (1 + counts.max()):
            break
        active[best] = True
        while active.any():
            chosen = np.flatnonzero(active)
            target = np.linalg.lstsq(patterns[:, chosen], counts, rcond=None)[0]
            low = target <= 1e-9
            if not low.any():
                repeats[:] = 0
                repeats[chosen] = target
                break
            # Walk towards the solution until the first repeat reaches zero, and let that pattern go.
            now = repeats[chosen]
            step = (now[low] / np.maximum(now[low] - target[low], 1e-300)).min()
            repeats[chosen] = now + step * (target - now)
            active[chosen[(repeats[chosen] <= 1e-9) & low]] = False
            repeats[~active] = 0
    return repeats


def plan_windows(histogram: dict[int, int], classes: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces wanted per length class) with their number of windows; they use up the histogram.

    Class ``c`` holds pieces of at most ``c`` steps and a window holds ``classes`` steps.
    """
    counts = np.zeros(classes + 1, np.int64)
    for size, number in histogram.items():
        counts[size] = number
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: dict[int, int], most: float = np.inf) -> None:
        number = int(min(most, *(counts[c] // n for c, n in pattern.items())))
        if number > 0:
            plan.append((pattern, number))
            for c, n in pattern.items():
                counts[c] -= n * number

    use({classes: 1})
    present = [c for c in range(1, classes) if counts[c]]
    combinations: set[tuple[int, ...]] = set()
    for i, a in enumerate(present):
        if counts[classes - a] and a <= classes - a:
            combinations.add((a, classes - a))
        combinations.update((a, b, classes - a - b) for b in present[i:] if b <= classes - a - b and counts[classes - a - b])
    shallow = sorted(combinations)
    if shallow:
        matrix = np.zeros((classes + 1, len(shallow)))
        for column, sizes in enumerate(shallow):
            for size in sizes:
                matrix[size, column] += 1
        repeats = solve_repeats(matrix, counts.astype(float))
        for column in np.argsort(-repeats, kind="stable"):
            if repeats[column] >= 1:
                sizes = shallow[column]
                use({c: sizes.count(c) for c in sizes}, np.floor(repeats[column] + 1e-6))
    while counts.any():
        # Largest class first, then always the largest that still fits.
        pattern, room = {}, classes
        for c in np.flatnonzero(counts)[::-1]:
            if taken := min(room // int(c), int(counts[c])):
                pattern[int(c)] = taken
                room -= taken * int(c)
        use(pattern)
    return plan


def assign_windows(pieces: DataFrame, window: int = WINDOW, width: int = CLASS_WIDTH) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` there to every piece of a stored table with a ``length``.

    Ties in length are ordered by place in the table, so repeated rows each get
    their own room.  An empty table stays empty.
    """
    spark, classes = pieces.sparkSession, window // width
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    # Ranks and windows need no token ids, which join at the end.
    table = pieces.select("length", F.ceil(F.col("length") / width).cast("int").alias("_class"), *place)
    sizes = table.groupBy("_file", "_class").agg(F.count("*").alias("_n"))
    histogram = {r["_class"]: r["n"] for r in sizes.groupBy("_class").agg(F.sum("_n").alias("n")).collect()}

    places, used, windows = [], dict.fromkeys(range(classes + 1), 0), 0
    for pattern, number in plan_windows(histogram, classes):
        for c, n in pattern.items():
            places.append((c, used[c], used[c] + n * number, windows, n))
            used[c] += n * number
        windows += number
    # At most a few places per pattern and a few patterns per class, whatever the corpus holds.
    ranges = spark.createDataFrame(places, "_class int, _from long, _to long, _first long, _each long")

    earlier = Window.partitionBy("_class").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy("_file", "_class").orderBy("_row")) - 1
    ranked = table.withColumn("_local", local).join(starts, ["_file", "_class"])
    ranked = ranked.withColumn("_rank", F.col("_base") + F.col("_local"))
    placed = ranked.join(F.broadcast(ranges), "_class").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy("_file", "_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    placed = placed.select("_file", "_row", "sequence_id", "offset")
    return pieces.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], *place).join(
        placed, ["_file", "_row"]).drop("_file", "_row")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Documents to placed pieces with their token ids."""
    return assign_windows(stored(cut_documents(docs, vocabulary), "pieces"))
