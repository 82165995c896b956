"""Mix sources to target weights: repeat each document a random number of times with the right mean, then shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sources up to this number are broadcast with their rates, a few kilobytes each; more are joined by shuffle.
BROADCAST_SOURCES = 2000


def counts_below(rate: float) -> list[float]:
    """Cumulative Poisson distribution for 0, 1, 2, ... until what is left is under 1e-15."""
    total, out = 0.0, []
    for k in range(int(rate + 12 * math.sqrt(rate) + 30)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
        out.append(min(total, 1.0))
    return out


def source_rates(docs: DataFrame, source: str, text: str, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """Bytes, target share and mean repetition rate of each source."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.withColumn("weight", F.coalesce(named[F.col("source")], F.lit(0.0)))
    whole = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    share = F.col("weight") / F.col("all_weight")
    return sizes.join(F.broadcast(whole)).select("source", share.alias("share"), (share * F.col("all_bytes") / F.col("bytes")).alias("rate"))


def mix(
    docs: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """``docs`` resampled so that each source has its target share of all bytes, in random order.

    ``weights`` maps sources to weights; sources it lacks are left out. Without it, weights are source sizes to the power
    ``flatten``, which lifts small sources. Each document appears as often as a Poisson variable with its source's mean
    rate says, inverted at a hash of its id, or of its text if it has none, so reruns agree. Rows keep their columns and gain ``copy``, from 0; an
    input column of that name is replaced. A null source is a source of its own. Repeated rows are drawn alike.
    """

    @F.pandas_udf("array<double>")
    def below(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rates in parts:
            yield rates.map(counts_below)

    rates = source_rates(docs, source, text, weights, flatten).where("share > 0").select(F.col("source").alias("_source"), below("rate").alias("_below"))
    rates = rates.persist()
    small = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    # Rows without an id are told apart by their text.
    named = lambda *more: F.when(F.col(id).isNull(), F.xxhash64(*more, F.col(text))).otherwise(F.xxhash64(*more[:1], F.col(id), *more[1:]))
    even = F.shiftrightunsigned(named(F.lit(seed)), 11) / F.lit(float(1 << 53))
    joined = docs.join(F.broadcast(rates) if small else rates, F.col(source).eqNullSafe(F.col("_source")))
    times = F.size(F.filter("_below", lambda p: p <= even))
    kept = [F.col(c) for c in docs.columns if c != "copy"]
    copies = joined.withColumn("_times", times).where("_times > 0").select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = named(F.lit(seed + 1), F.col("copy"))
    return copies.repartition(parts, order).sortWithinPartitions(F.xxhash64(order))
