"""Personal data: fixed patterns, and identifiers that a corpus gives away by the words in front of them.

The fixed patterns find seeds. The two words before a seed are a lexical pattern. Patterns and the values behind them form
a graph, in which patterns score by their values and values by their patterns, in turns. What trusted patterns introduce
counts as personal data too, whatever it looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import CLOSE, INNER, NEUTRAL, OPEN, bind, matches, saved, small, span_count, span_text

KINDS = ["email", "ip", "card", "phone", "context"]
#: Pattern and a cheaper test for each kind. Matches never start inside a run that an earlier start has covered, so long
#: runs are read once.
EMAIL = r"((?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)()"
IP = r"((?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)()"
CARD = r"((?<![0-9])[0-9](?:[\x20-]?[0-9])++)()"
PHONE = r"(\+[0-9][\x20().0-9-]+[0-9])()"
#: A label and its sign in front of a value, as in key=value or "key":"value", but no group of an address with colons.
LABEL = r"(?<![\p{L}\p{N}_.:=/-])((?![0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{0,4}:)[\p{L}_][\p{L}\p{N}_.-]*+[\"']?[:=])(?=[^\s/])"
#: Places where a text is cut: behind white space, behind an opening sign, and at marks.
CUT = rf"{OPEN}|(?<=\s)(?=[^\s{OPEN}])|(?<=[(\"<\[])(?=[\p{{L}}\p{{N}}])"

#: Patterns or documents up to this number are broadcast, and pairs of numbers.
BROADCAST_ROWS, BROADCAST_PAIRS = 200_000, 2_000_000


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns that pass their checks."""
    digits = lambda s: F.regexp_replace(s["head"], "[^0-9]", "")

    small_parts = lambda s: ~s["head"].rlike(r"(?<![0-9])0*+(?:[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]|[1-9][0-9]{3})")
    card = lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s))
    found = [
        matches(text, EMAIL, 0, "@"),
        F.filter(matches(text, IP, 1, r"[0-9]\.[0-9]"), small_parts),
        F.filter(matches(text, CARD, 2, r"[0-9][\x20-]?[0-9]"), card),
        F.filter(matches(text, PHONE, 3, r"\+[0-9]"), lambda s: F.length(digits(s)).between(10, 15)),
    ]
    return F.concat(*found)


def pieces(text: Column, fixed: Column) -> Column:
    """The whole text cut into words, each with what follows up to the next.

    Fixed spans are one piece each, with CLOSE in front, and INNER in place of white space and opening signs.
    """
    ordered = F.array_sort(F.transform(fixed, lambda s: F.struct(s["start"], s["end"])))

    def marked(plain: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            value = F.translate(F.substring(plain, s["start"] + 1, s["end"] - s["start"]), " (", INNER * 2)
            out = F.concat(state["out"], F.substring(plain, state["at"] + 1, s["start"] - state["at"]), F.lit(OPEN + CLOSE), value, F.lit(OPEN))
            return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), out.alias("out"))).otherwise(state)

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        whole = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(plain, s["at"] + 1, F.length(plain))))
        return F.when(F.size(fixed) > 0, whole).otherwise(plain)

    plain = F.translate(text, OPEN + INNER + CLOSE, NEUTRAL * 3)
    return F.split(F.regexp_replace(bind(plain, marked), LABEL, f"$1{OPEN}"), CUT)


def uses(text: Column, fixed: Column) -> Column:
    """Every word behind two others: its piece, hashes of the two and of itself, and whether it is a seed or has four digits."""
    bare = lambda p: F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", "")
    named = lambda p, i: F.struct(i.alias("at"), bare(p).alias("bare"), F.when(p.startswith(CLOSE), F.lower(p)).alias("seed"))

    def behind(w: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            context = F.when(i >= 2, F.xxhash64(F.get(w, i - 2)["bare"], F.get(w, i - 1)["bare"]))
            value = F.xxhash64(F.coalesce(x["seed"], x["bare"]))
            code = x["bare"].rlike("[0-9][^0-9]*[0-9][^0-9]*[0-9][^0-9]*[0-9]")
            return F.struct(x["at"].alias("at"), context.alias("context"), value.alias("value"), x["seed"].isNotNull().alias("seed"), code.alias("code"))

        return F.filter(F.transform(w, one), lambda u: u["context"].isNotNull())

    return bind(F.filter(F.transform(pieces(text, fixed), named), lambda w: w["bare"] != ""), behind)


def places(parts: Column, found: Column) -> Column:
    """Spans of the words in the pieces ``found``, without the punctuation around them."""

    def one(i: Column) -> Column:
        before = F.length(F.translate(F.array_join(F.slice(parts, 1, i), ""), CLOSE, ""))
        piece = F.get(parts, i)
        core = F.regexp_replace(piece, r"^[(\"'<\[{,;:=]+", "")
        start = (before + F.length(piece) - F.length(core)).cast("int")
        end = start + F.length(F.regexp_replace(core, r"[^\p{L}\p{N}]+$", ""))
        return F.struct(start.alias("start"), F.lit(4).alias("kind"), end.alias("end"))

    return F.transform(found, one)


USES = "array<struct<at:int,context:bigint,value:bigint,seed:boolean,code:boolean>>"


def personal_data(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_support: int = 5,
    min_trust: float = 0.5,
    rounds: int = 3,
) -> DataFrame:
    """``id``, ``key`` (hash of the text) and ``spans`` (array of start, kind, end) of every row.

    Positions are code points, ends exclusive; kinds are places in ``KINDS``. A pattern needs ``min_support`` different
    known values behind it, and its trust is the share of its occurrences that a known value follows. A value is known if
    it is a seed, or has four digits or more and its patterns reach ``min_trust`` together. Other words may be ordinary
    ones, so they are no evidence, but behind a pattern of ``min_trust`` any word is personal data. Null and empty texts have no spans. Equal texts get equal
    results and count once in the scores.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("key"), body.alias("body"), fixed_spans(body).alias("fixed"))
    spans = F.transform(fixed_spans(body), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    first = docs.select(F.col(id).alias("id"), F.xxhash64(body).alias("key"), body.alias("body"), spans.alias("fixed"))
    telling = F.filter(uses(F.col("body"), F.col("fixed")), lambda u: u["seed"] | u["code"]).cast(USES)
    base = saved(first.select("id", "key", "fixed", F.when(F.col("body").rlike("[0-9@]"), telling).otherwise(F.array().cast(USES)).alias("telling")))

    # Only seeds and words with four digits can be known values. An occurrence is a place in a text; copies add none.
    links = base.where(F.size("telling") > 0).groupBy("key").agg(F.first("telling").alias("telling"))
    links = links.select(F.explode("telling").alias("u")).select("u.*").groupBy("context", "value")
    links = saved(links.agg(F.count("value").alias("uses"), F.max("code").alias("code"), F.max("seed").alias("seed"), F.max("seed").cast("double").alias("score")))
    tried = links.groupBy("context").agg(F.count("value").alias("n"), F.sum("uses").alias("most")).where(F.col("n") >= min_support)
    tried = saved(tried.select("context", "most"))
    # Of all other words, only their number behind each pattern matters. A text with n copies counts one n-th in each. All
    # pairs of words are counted before the patterns tried are picked, as these become most of them in a large corpus.
    copies = saved(base.groupBy("key").agg(F.count("key").alias("copies")).where("copies > 1"))
    behind = texts.join(small(copies, BROADCAST_PAIRS), "key", "left").select("copies", F.explode(F.transform(uses(F.col("body"), F.col("fixed")), lambda u: u["context"])).alias("context"))
    sizes = behind.groupBy("context").agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("size")).join(tried, "context")
    # A pattern can only be trusted if enough of what follows it may be known.
    links = saved(links.join(sizes.where(F.col("most") >= min_trust * F.col("size")).select("context", "size"), "context"))

    def trusted(links: DataFrame) -> DataFrame:
        score = F.when(F.col("score") >= min_trust, F.col("score")).otherwise(0.0)
        trust = links.groupBy("context").agg((F.sum(score * F.col("uses")) / F.max("size")).alias("trust"), F.sum(score).alias("known"))
        return trust.select("context", F.when(F.col("known") >= min_support, F.least("trust", F.lit(1.0))).otherwise(0.0).alias("trust"))

    for _ in range(rounds):
        doubt = F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999999)))))
        scores = links.where("code").join(trusted(links), "context").groupBy("value").agg((1 - doubt).alias("new"))
        links = saved(links.join(scores, "value", "left").select("context", "value", "uses", "code", "seed", "size", F.greatest("score", "new").alias("score")))
    open_ = saved(trusted(links).where(F.col("trust") >= min_trust).select("context"))
    known = saved(links.where(F.col("code") & ~F.col("seed") & (F.col("score") >= min_trust)).select("value").distinct())
    if open_.isEmpty() and known.isEmpty():
        return base.select("id", "key", F.col("fixed").alias("spans"))
    every = texts.select("key", F.explode(uses(F.col("body"), F.col("fixed"))).alias("u")).select("key", "u.*").where("not seed")
    every = every.join(small(tried.select("context"), BROADCAST_PAIRS), "context")
    every = every.join(small(open_.withColumn("open", F.lit(True)), BROADCAST_PAIRS), "context", "left")
    every = every.join(small(known.withColumn("known", F.lit(True)), BROADCAST_PAIRS), "value", "left").where("open or known")
    found = saved(every.groupBy("key").agg(F.collect_set("at").alias("found")))
    more = texts.join(small(found, BROADCAST_ROWS), "key").select("key", "found", pieces(F.col("body"), F.col("fixed")).alias("parts"))
    more = more.select("key", places(F.col("parts"), F.col("found")).alias("more")).dropDuplicates(["key"])
    return base.join(more, "key", "left").select("id", "key", F.when(F.col("more").isNull(), F.col("fixed")).otherwise(F.concat("fixed", "more")).alias("spans"))


def redact(docs: DataFrame, id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with the kind in angle brackets in place of each piece of personal data, and no other change.

    Of overlapping spans the first names the piece, which reaches to the end of the last.
    """
    found = personal_data(docs, id, text, **limits).where(F.size("spans") > 0).dropDuplicates(["id", "key"])
    found = saved(found.select(F.col("id").alias("_id"), F.col("key").alias("_key"), F.array_sort("spans").alias("_spans")))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    body = F.col(text)

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(state["out"], F.substring(body, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]])
        out = F.when(s["start"] >= state["at"], piece).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    joined = docs.join(small(found, BROADCAST_ROWS // 10), F.col(id).eqNullSafe(F.col("_id")) & (F.xxhash64(body) == F.col("_key")), "left")
    new = F.when(F.col("_spans").isNull(), body).otherwise(clean)
    return joined.select(*[new.alias(c) if c == text else F.col(c) for c in docs.columns])


def described(found: DataFrame) -> DataFrame:
    """``found`` with ``base`` and ``spans`` as text, and a count for each fixed kind."""
    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [span_count(F.col("spans"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    return found.select("id", *counts, span_text(base, KINDS).alias("base"), span_text(F.col("spans"), KINDS).alias("spans"))
