"""Near-duplicate texts by SimHash, searched with a generalised pigeonhole.

The bits of the fingerprints are split into parts, correlated bits together.
If every part ``i`` has a threshold ``t_i`` and these add up to the allowed
distance minus the number of parts plus one, two fingerprints within that
distance are within ``t_i`` of each other in at least one part (-1 skips a
part).  Dynamic programming picks the thresholds with the fewest expected
candidates; probing finds the candidates and their full distance verifies them.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnlens.llm.common import text_or_empty
from churnlens.llm.components import connected_components
from churnlens.operators.joins import join_large
from churnlens.session import checkpointed

BITS = 64
SAMPLE = 5_000  # fingerprints that guide the split into parts
CROWD = 50  # buckets beyond this size are linked through midpoints instead of pairs


def fingerprint(text: str, shingle: int) -> int:
    """Bitwise majority over the hashes of all word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(bits.sum(axis=0) * 2 > len(hashes)).view("<i8")[0])


def split_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in parts of near-equal size, each grown by the bit most correlated with it."""
    table = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    spread = table.std(axis=0) > 0
    likeness = np.zeros((BITS, BITS))
    if spread.sum() > 1:
        likeness[np.ix_(spread, spread)] = np.abs(np.corrcoef(table[:, spread].T.astype(float)))
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(free.pop(int(likeness[np.ix_(free, group)].mean(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def part_key(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return values & np.uint64(sum(1 << b for b in bits))


def allot(sample: np.ndarray, total: int, distance: int) -> tuple[float, list[tuple[list[int], int]]]:
    """The cheapest split: parts with their thresholds, for ``total`` fingerprints like the sample's."""
    best = (float("inf"), [])
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    some = sample[:1000]
    for parts in range(1, distance + 2):
        groups, costs = split_bits(sample, parts), []
        for bits in groups:
            row = [0.0]
            for near in range(distance + 1):
                if near == 0:
                    _, sizes = np.unique(part_key(sample, bits), return_counts=True)
                    share = (sizes * (sizes - 1) / 2).sum() / pairs
                else:
                    apart = np.bitwise_count(part_key(some, bits)[:, None] ^ part_key(some, bits))
                    share = ((apart <= near).sum() - len(some)) / max(1, len(some) * (len(some) - 1))
                ball = sum(comb(len(bits), k) for k in range(near + 1))
                share = max(share, ball / 2.0 ** len(bits))
                row.append(total * ball + share * total * total / 2)
            costs.append(row)
        # table[s]: least cost of the parts so far with thresholds plus one adding up to s.
        table = {0: (0.0, [])}
        for row in costs:
            table = {s: min((table[s - k][0] + row[k], table[s - k][1] + [k - 1]) for k in range(distance + 2) if s - k in table)
                     for s in range(distance + 2)}
        cost, thresholds = table[distance + 1]
        if cost < best[0]:
            best = (cost, [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0])
    return best


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``fingerprint`` values of a stored table.

    Not every pair is listed: within crowded buckets each fingerprint links to
    the smallest one that shares a midpoint with it.  The components are those
    of all pairs within the distance, which must be even.
    """
    if distance % 2:
        raise ValueError("the allowed distance must be even")
    total = prints.count()
    share = int(min(1.0, SAMPLE / max(1, total)) * 1_000_000)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < share).toPandas()
    values = np.sort(sample["fingerprint"].to_numpy("i8").view("u8"))
    if total < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    _, plan = allot(values, total, distance)

    masks = [signed(sum(1 << b for b in bits)) for bits, _ in plan]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for i, m in enumerate(masks)])
    index = prints.select("fingerprint", F.inline(keys))
    sizes = index.groupBy("part", "key").agg(F.count("*").alias("size"))
    index = checkpointed(join_large(index, sizes, ["part", "key"]))

    probes = None
    for i, (bits, near) in enumerate(plan):
        flips = [signed(sum(1 << b for b in chosen)) for k in range(near + 1) for chosen in combinations(bits, k)]
        key = F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip")
        own = index.where((F.col("part") == i) & (F.col("size") <= CROWD)).select("part", "key", "fingerprint", key)
        own = own.select("part", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), F.col("fingerprint").alias("a"))
        probes = own if probes is None else probes.union(own)
    other = index.select("part", "key", F.col("fingerprint").alias("b"))
    pairs = join_large(probes, other, ["part", "key"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")

    # Two fingerprints within an even distance have a midpoint at half of it from both.  All that
    # share a midpoint are within the distance, and there are only as many as the steps below.
    crowd = index.where(F.col("size") > CROWD).select("fingerprint").distinct()
    steps = [signed(sum(1 << b for b in chosen)) for k in range(distance // 2 + 1) for chosen in combinations(range(BITS), k)]
    around = crowd.select("fingerprint", F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("middle"))
    groups = around.groupBy("middle").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
    met = groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b").distinct()
    return pairs.union(met)


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Add the signed 64-bit ``fingerprint`` of every text; texts without a word get zero."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle)).astype("int64")

    return docs.withColumn("fingerprint", compute(text_or_empty()))


def near_duplicates(table: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id`` (smallest doc_id of the group) and ``is_first`` to a stored table with fingerprints.

    Every row is in one group; exactly one row of each group is first, also
    where doc_ids repeat or are null (these come last).
    """
    place = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id",
                     F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = table.drop("component_id", "is_first").withColumn("_place", place)
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("_place").alias("_first")))
    links = similar_fingerprints(prints.select("fingerprint"), distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = join_large(prints, roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = grouped.groupBy("root").agg(F.min("_first").alias("_leader"))
    leaders = join_large(grouped.select("fingerprint", "root"), firsts, "root").select("fingerprint", "_leader")
    return join_large(rows, leaders, "fingerprint").select(
        *[c for c in table.columns if c not in ("component_id", "is_first")],
        F.col("_leader.doc_id").alias("component_id"), (F.col("_place") == F.col("_leader")).alias("is_first"))
