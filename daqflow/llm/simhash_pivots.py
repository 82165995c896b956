"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked within a few differing bits.

Candidates share two of their bands of bits. A table of distances to reference fingerprints then discards most of them:
two fingerprints within ``max_bits`` of each other differ by at most as much in their distance to any reference. What
survives is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import saved
from daqflow.llm.components import connected_components

REFERENCES = 16
#: Buckets with more fingerprints than this are linked through shared neighbours and not by pairs.
PAIRED = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed number; 0 for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    found = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in found), np.uint64, len(found))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        counts += np.unpackbits(hashes[at : at + 8192].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``key`` (hash of the text) and ``fingerprint`` (long) of every row.

    ASCII letters count as lower case and words are parted by ASCII white space. A text of fewer words than a shingle is
    one shingle; a null or empty text has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("key"), hashed(text).alias("fingerprint"))


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints of ``distinct`` within ``max_bits`` (1 or 2) of each other.

    Fingerprints so close share at least two of ``max_bits + 2`` bands. Small buckets are joined with themselves. In a
    larger bucket each fingerprint meets the others at their common neighbours, values one bit away; at most 65
    fingerprints share one, so that cost stays in proportion to the bucket, and no close pair is missed.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    width = 64 // (max_bits + 2)
    edge = [i * width for i in range(max_bits + 2)] + [64]
    bands = [((1 << b) - (1 << a)) for a, b in zip(edge, edge[1:])]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")
    f = F.col("fingerprint")
    keys = [F.struct(F.lit(k).alias("k"), f.bitwiseAND(signed(x | y)).alias("v")) for k, (x, y) in enumerate(combinations(bands, 2))]
    table = [F.bit_count(f.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte").alias(f"p{i}") for i in range(REFERENCES)]
    keyed = distinct.select(f, *table, F.explode(F.array(*keys)).alias("key")).select("key.k", "key.v", "fingerprint", *[f"p{i}" for i in range(REFERENCES)])
    sizes = keyed.groupBy("k", "v").agg(F.count("k").alias("n")).where("n > 1")
    sized = saved(keyed.join(sizes, ["k", "v"]))

    pairs = sized.where(F.col("n") <= PAIRED)
    x, y = pairs.alias("x"), pairs.alias("y")
    apart = F.greatest(*[F.abs(F.col(f"x.p{i}") - F.col(f"y.p{i}")) for i in range(REFERENCES)])
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    on = [F.col("x.k") == F.col("y.k"), F.col("x.v") == F.col("y.v"), F.col("x.fingerprint") < F.col("y.fingerprint"), apart <= max_bits, near]
    close = x.join(y, reduce(Column.__and__, on)).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    flips = [signed(1 << i) for i in range(64)]
    if max_bits == 2:
        meet = F.array(f, *[f.bitwiseXOR(b) for b in flips])
    else:
        meet = F.array(*[F.struct(F.lit(i), f.bitwiseAND(F.bitwise_not(b))) for i, b in enumerate(flips)])
    crowd = sized.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    groups = crowd.select(f, F.explode(meet).alias("at")).groupBy("at").agg(F.min(f).alias("a"), F.collect_list(f).alias("all"))
    return close.union(groups.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b")).distinct()


def grouped(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id``, ``key``, ``fingerprint`` and ``first`` of every row: the row that leads its group, as a struct with ``id`` and ``key``.

    That is the row with the smallest id, then the smallest key. Null ids come last.
    """
    found = saved(fingerprints(docs, id, text, shingle))
    distinct = found.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("least"))
    roots = connected_components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    of = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = of.groupBy("root").agg(F.min("least").alias("first"))
    return found.join(of.join(least, "root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, for every row of ``docs``.

    Copies meet once, as one fingerprint, so a group of copies of any size costs one row in the search. Rows without
    words are linked like others. Repeated rows get the same result; null ids never name a component unless it has
    no other.
    """
    return grouped(docs, id, text, **limits).select("id", "fingerprint", F.col("first.id").alias("component_id"))


def first_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows are told apart by id and text, so different texts under one id, or without an id, are different documents.
    """
    groups = grouped(docs, id, text, **limits)
    leads = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))
    copies = groups.where(~leads).select(F.col("id").alias("_copy"), F.col("key").alias("_copy_key")).distinct()
    keyed = docs.withColumn("_key", F.xxhash64(text))
    kept = keyed.join(copies, (F.col("_key") == F.col("_copy_key")) & F.col(id).eqNullSafe(F.col("_copy")), "left_anti")
    return kept.dropDuplicates([id, "_key"]).drop("_key")
