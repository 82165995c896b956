"""Line-first quality rules: drop bad lines, then reject documents that lose too much of their text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import bind, words

SYMBOLS = "[#*$%&|<>]"

#: Symbols that prose hardly uses, and doubled exclamation or question marks.
NOISE = r"[#*$%&<>=_~^\\|]|[!?]{2,}"
#: Largest share of a line's characters that may be noise.
NOISE_SHARE = 0.08
#: What separates the items of menus, breadcrumbs and table rows; a line with three or more of them, at most ITEM_CHARS
#: characters apart on average, is navigation.
SEPARATORS = "[|»›•·]"
ITEM_CHARS = 60
#: Lower-case phrases that belong to a page and not to its text, in lines of at most BOILERPLATE_CHARS characters.
BOILERPLATE = (
    r"all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|enable javascript|"
    r"click here|sign up for|subscribe to|share (?:this|on)|skip to content|lorem ipsum"
)
BOILERPLATE_CHARS = 200


def repeated_window_words(found: Column, size: int = 3) -> Column:
    """How many words of the array ``found`` lie in windows of ``size`` words that occur twice or more in it.

    Each window becomes one number, its hash above its position, so that sorting plain numbers makes equal windows
    neighbours. Only neighbours with equal hashes are then compared word by word.
    """

    def counted(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))  # enough for every position
        of = lambda name, *args: F.call_function(name, *args)

        def numbers(b: Column) -> Column:
            high = lambda x, i: of("shiftleft", F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]), b)
            return F.sort_array(F.slice(F.transform(w, lambda x, i: high(x, i) + i), 1, F.size(w) - size + 1))

        def position(x: Column, b: Column) -> Column:
            return x.bitwiseAND(of("shiftleft", F.lit(1).cast("long"), b) - 1).cast("int")

        def repeats(s: Column, b: Column) -> Column:
            near = lambda x, y: of("shiftright", x.bitwiseXOR(y), b) == 0
            twins = F.filter(s, lambda x, k: near(x, F.get(s, k - 1)) | near(x, F.get(s, k + 1)))

            def same(x: Column, y: Column) -> Column:
                checks = [F.get(w, position(x, b) + k) == F.get(w, position(y, b) + k) for k in range(size)]
                return reduce(Column.__and__, checks)

            true = bind(twins, lambda t: F.filter(t, lambda x, k: same(x, F.get(t, k - 1)) | same(x, F.get(t, k + 1))))
            return F.sort_array(F.transform(true, lambda x: position(x, b)))

        def covered(starts: Column) -> Column:
            added = F.transform(starts, lambda i, k: F.least(F.lit(size), F.coalesce(i - F.get(starts, k - 1), F.lit(size))))
            return F.aggregate(added, F.lit(0), lambda a, x: a + x)

        return bind(bits, lambda b: bind(bind(numbers(b), lambda s: repeats(s, b)), covered))

    return F.when(F.size(found) > size, bind(found, counted)).otherwise(0).cast("long")


def assess(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_lost_share: float = 0.3,
) -> DataFrame:
    """Judge every line, then every document.

    Returns one row per input row with two structs, so that no column of the input can clash with a measure:
    ``doc`` holds the input's columns, ``quality`` the measures, ``clean_text`` (the lines that pass, in order),
    ``lost_share`` (characters in failing lines, of all) and ``kept``.

    A document is kept if it has ``min_words`` words, repeats at most ``max_repeat_share`` of them in three-word windows
    and loses at most ``max_lost_share`` of its characters. A null or empty text has no words and is not kept. Repeated
    rows are judged alike, each on its own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.struct("*").alias("doc"), body.alias("body"), words(body).alias("words"), F.split(body, "\n").alias("lines"))

    def count(line: Column, pattern: str) -> Column:
        return F.length(line) - F.length(F.regexp_replace(line, pattern, ""))

    def passes(line: Column) -> Column:
        punctuation = count(line, NOISE) > NOISE_SHARE * F.length(line)
        navigation = reduce(Column.__or__, map(line.contains, SEPARATORS[1:-1])) & (count(line, SEPARATORS) >= F.greatest(F.lit(3), F.length(line) / ITEM_CHARS))
        boilerplate = (F.length(line) <= BOILERPLATE_CHARS) & F.lower(line).rlike(BOILERPLATE)
        return ~(punctuation | navigation | boilerplate)

    filled = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = parts.select("doc", "body", "words", F.filter("lines", passes).alias("good"), filled.alias("filled"))
    measured = parts.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.array_join("good", "\n").alias("clean_text"),
        F.length("body").alias("body_chars"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    lost = F.when(F.col("body_chars") > 0, 1 - F.length("clean_text") / F.col("body_chars")).otherwise(0.0)
    judged = measured.withColumns({"base_failed": failed, "lost_share": lost})
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_share", "clean_text"]
    kept = ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share)
    return judged.select("doc", F.struct(*names, kept.alias("kept")).alias("quality"))


def keep_good(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """The documents that ``assess`` keeps, with the input's columns and the cleaned text in place of the text."""
    judged = assess(docs, text, **limits).where("quality.kept")
    return judged.select(*[F.col("quality.clean_text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
