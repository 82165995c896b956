"""Secrets in text: fixed patterns, and strings that look random to a pair of character Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import matches, saved, words

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)"
ACCESS = r"(AKIA[A-Z0-9]{16,})()"
HEX = r"((?<![0-9a-f])[0-9a-f]{24,})()"
#: Runs that may be secrets; they also need a letter.
CANDIDATE = r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,})()"
#: Characters of the models, each a state; all others share state 0.
STATES = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
WIDTH = len(STATES) + 1
#: Weight, in observed transitions, of how common a character is anywhere when it follows a given one.
PRIOR = 10.0


def transitions(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    state = lambda i: F.call_function("instr", F.lit(STATES), F.substring(value, i, 1))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: state(i) * WIDTH + state(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition from labelled samples (``value``, ``secret``).

    The driver gets two counts for each pair of states. Values under two characters teach nothing. Without samples of both kinds every ratio is 0, so nothing looks random.
    """
    pairs = samples.where(F.length("value") > 1).select("secret", F.explode(transitions(F.col("value"))).alias("t"))
    counts = {(r.secret, r.t): r.n for r in pairs.where("secret is not null").groupBy("secret", "t").agg(F.count("t").alias("n")).collect()}
    if len({secret for secret, _ in counts}) < 2:
        return [0.0] * WIDTH * WIDTH

    def logs(secret: bool) -> list[float]:
        rows = [[counts.get((secret, a * WIDTH + b), 0) for b in range(WIDTH)] for a in range(WIDTH)]
        total = sum(map(sum, rows))
        single = [(sum(column) + 0.5) / (total + 0.5 * WIDTH) for column in zip(*rows)]
        return [math.log((n + PRIOR * p) / (sum(row) + PRIOR)) for row in rows for n, p in zip(row, single)]

    return [a - b for a, b in zip(logs(True), logs(False))]


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier the random model makes a value than the ordinary one, as a log."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(transitions(value), F.lit(0.0), lambda a, t: a + F.get(table, t))


def secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 50_000, min_ratio: float = 12.0) -> DataFrame:
    """``id`` and ``spans`` (start, kind, end, value) of every row: code points, ends exclusive, places in ``KINDS``.

    The models learn from values that the fixed patterns find, as random strings, and from longer words of about
    ``sample`` rows chosen by a hash of their ids, as ordinary ones. Null and empty texts have no spans; repeated rows
    get equal results.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(matches(body, ASSIGN, 0), lambda s: F.length(s["value"]) >= 6)
    fixed = F.concat(assign, matches(body, ACCESS, 1, "AKIA"), matches(body, HEX, 2))
    lettered = lambda c: c["head"].rlike("[A-Za-z]")
    first = docs.select(F.col(id).alias("id"), fixed.alias("fixed"), F.filter(matches(body, CANDIDATE, 3), lettered).alias("other"))
    apart = lambda c: ~F.exists("fixed", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    found = saved(first.select("id", "fixed", F.filter("other", apart).alias("other")))

    value = lambda s: F.when(s["value"] != "", s["value"]).otherwise(s["head"])
    random = found.select(F.explode(F.transform("fixed", value)).alias("value")).select("value", F.lit(True).alias("secret"))
    share = max(1, docs.count() // sample)
    some = docs.where(F.pmod(F.xxhash64(id), F.lit(share)) == 0)
    plain = some.select(F.explode(F.filter(words(F.col(text)), lambda w: w.rlike(r"^[A-Za-z0-9+/_=-]{6,40}[.,;:]?$") & ~w.rlike("[0-9]{3}|[0-9].*[0-9].*[0-9]"))).alias("value"))
    model = train(random.union(plain.select("value", F.lit(False))))
    looks = F.filter("other", lambda c: log_ratio(c["head"], model) >= min_ratio)
    return found.select("id", F.concat("fixed", looks).alias("spans"))
