"""Column helpers that the text operators share. Everything here runs inside the JVM."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, six characters in Java's patterns. Words are maximal runs of anything else.
SPACE = r"\s"

#: Private-use characters that mark the edges of matches. Text that holds them gets NEUTRAL instead, which no pattern
#: tells apart from them, so lengths and matches stay as they are.
OPEN, INNER, CLOSE, NEUTRAL = "\ue000", "\ue001", "\ue002", "\ue003"

#: Matches of one text that are gathered at a time.
GROUP = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text in order; no words for null."""
    found = F.array_remove(F.split(text, SPACE + "+"), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def matches(text: Column, pattern: str, kind: int, hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, which must have exactly two groups that cover the match.

    An array of structs (start, kind, end, head, value): code points, end exclusive, and the texts of the two groups.
    ``hint`` is a cheaper pattern that every text with a match also has.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,head:string,value:string>>")
    plain = F.translate(text, OPEN + INNER + CLOSE, NEUTRAL * 3)
    plain = F.when(text.rlike(f"[{OPEN}{INNER}{CLOSE}]"), plain).otherwise(text)
    marked = F.regexp_replace(plain, F.lit(pattern), F.lit(f"{OPEN}$1{INNER}$2{CLOSE}"))

    def located(pieces: Column) -> Column:
        # Every piece but the first is "head INNER value CLOSE text up to the next match".
        def step(state: Column, piece: Column) -> Column:
            head = F.substring_index(piece, INNER, 1)
            value = F.substring_index(F.substring_index(piece, CLOSE, 1), INNER, -1)
            end = state["at"] + F.length(head) + F.length(value)
            one = F.struct(
                state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), head.alias("head"), value.alias("value")
            )
            return F.struct((state["at"] + F.length(piece) - 2).alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

        # Matches are gathered in groups, each from position 0, so that a text with very many costs no square of their number.
        empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
        firsts = F.when(F.size(pieces) > 1, F.sequence(F.lit(2), F.size(pieces), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
        groups = F.transform(firsts, lambda i: F.aggregate(F.slice(pieces, i, GROUP), empty, step))

        def shifted(groups: Column) -> Column:
            places = lambda done, g: F.concat(done, F.array(F.element_at(done, -1) + g["at"]))
            starts = F.aggregate(groups, F.array(F.length(pieces[0])), places)
            move = lambda m, by: F.struct((m["start"] + by).alias("start"), m["kind"].alias("kind"), (m["end"] + by).alias("end"), m["head"].alias("head"), m["value"].alias("value"))
            return F.flatten(F.transform(groups, lambda g, i: F.transform(g["found"], lambda m: move(m, F.get(starts, i)))))

        return bind(groups, shifted)

    found = bind(F.split(marked, OPEN), located)
    return F.when(text.rlike(hint or pattern), found).otherwise(none)


def span_count(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def saved(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder that all executors share, so that its rows outlive lost executors.

    A session without a checkpoint folder gets one of its own, which only suits local runs.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="daqflow-checkpoints-"))
    return df.checkpoint()


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a join by shuffle.

    It is computed for the count and again for the join, so pass what is saved or cheap.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
