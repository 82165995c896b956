"""Find documents that hold benchmark items, also with other numbers, names and units.

Both sides become templates: numbers, names and units turn into typed placeholders. Windows of template words are joined
by hash. Where enough of an item's windows meet, the values in its slots must map to the document's values consistently,
over the whole document or in one stretch of it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import bind, saved, small, words

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm cm dm km mg kg ml cl dl oz lb lbs ft yd mi mph kph kmh kwh hz khz mhz ghz kb mb gb tb percent dollar dollars euro euros "
    "cent cents penny pennies pence pound pounds yen rupee rupees peso pesos franc francs dime dimes nickel nickels "
    "millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters metre metres "
    "kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles acre acres hectare hectares "
    "milligram milligrams gram grams kilogram kilograms kilo kilos ounce ounces stone stones ton tons tonne tonnes "
    "milliliter milliliters millilitre millilitres liter liters litre litres pint pints quart quarts gallon gallons cup cups "
    "teaspoon teaspoons tablespoon tablespoons barrel barrels millisecond milliseconds second seconds sec secs minute minutes min mins "
    "hour hours hr hrs day days week weeks fortnight fortnights month months quarter quarters year years decade decades century centuries "
    "degree degrees celsius fahrenheit kelvin watt watts kilowatt kilowatts volt volts amp amps ampere amperes ohm ohms joule joules "
    "calorie calories newton newtons pascal pascals hertz knot knots byte bytes kilobyte kilobytes megabyte megabytes gigabyte gigabytes"
).split()
NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
PUNCTUATION = string.punctuation + "¡¿«»“”‘’…–—"
#: Rows of benchmark windows, or of candidate documents, up to which they are broadcast: some tens of megabytes.
BROADCAST_ROWS = 500_000


def plain_words(text: Column) -> Column:
    """Words of a text without punctuation."""
    return words(F.translate(text, PUNCTUATION, ""))


def template_words(plain: Column) -> Column:
    """Words with placeholders for numbers (first a digit, or a number word), names (first a capital, and not all capitals) and units."""

    def template(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        slot = F.when(w.between("0", ":"), NUMBER).when((first != F.lower(first)) & ((w != F.upper(w)) | (F.length(w) == 1)), NAME)
        listed = F.when(F.lower(w).isin(NUMBERS), NUMBER).otherwise(UNIT)
        return slot.when(F.lower(w).isin(UNITS + NUMBERS), listed).otherwise(F.lower(w))

    return F.transform(plain, template)


def window_hashes(template: Column, size: int) -> Column:
    """A hash for each window of ``size`` template words."""

    def hashed(t: Column) -> Column:
        all = F.transform(t, lambda w, i: F.xxhash64(w, *[F.get(t, i + k) for k in range(1, size)]))
        return F.slice(all, 1, F.greatest(F.size(t) - size + 1, F.lit(0)))

    return bind(template, hashed)


def uncased_words(plain: Column, template: Column) -> Column:
    """Template words with names as lower-case words, which a text in other letter case shares."""
    return F.zip_with(template, plain, lambda t, w: F.when(t == NAME, F.lower(w)).otherwise(t))


def both_hashes(plain: Column, size: int) -> Column:
    """Hashes of all windows of a text, with names as placeholders and as lower-case words."""

    def hashed(w: Column) -> Column:
        both = lambda t: F.array_union(window_hashes(t, size), window_hashes(uncased_words(w, t), size))
        return bind(template_words(w), both)

    return bind(plain, hashed)


def row_key(id: str, text: str) -> Column:
    """A number that tells rows apart by id and text, also rows without an id."""
    return F.xxhash64(F.col(id).isNull(), F.col(id), F.col(text))


def stretches(shift: Column, width: int) -> Column:
    """Groups of alignments that are judged together, for an item that starts ``shift`` words into a document.

    All of the document, this alignment alone, and two overlapping ranges of alignments, for copies with a few words more
    or fewer.
    """
    near = [F.floor((shift + start) / (2 * width)) for start in (0, width)]
    return F.array(*[F.struct(F.lit(k).alias("k"), v.cast("long").alias("v")) for k, v in enumerate([F.lit(0), shift, *near])])


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = 5,
    min_share: float = 0.8,
) -> DataFrame:
    """One row for each document and benchmark item it holds: ``id``, ``key``, ``item``, ``share`` and ``slots_agree``.

    ``share`` is the part of the item's distinct windows that the document has, in any letter case, ``slots_agree`` the part of the item's
    slot values that always meet the same value of the document, in the best stretch that has enough of the windows; both
    are ``min_share`` or more. So a copy counts whatever else the document makes of the same template. Items shorter than a
    window and null or empty texts match nothing. Repeated rows give one result; different texts under one id are
    different documents, told apart by their ``row_key``.
    """
    items = benchmark.select(F.col(item).alias("item"), plain_words(F.col(item_text)).alias("item_words"))
    items = items.withColumn("t", template_words(F.col("item_words")))
    items = items.withColumn("uncased", window_hashes(uncased_words(F.col("item_words"), F.col("t")), size))
    # A window is named by its hash h, and found by each of its keys.
    part = lambda h, i: F.struct(i.alias("item_at"), h.alias("h"), F.array_distinct(F.array(h, F.get("uncased", i))).alias("keys"), F.slice("item_words", i + 1, size).alias("item_words"))
    items = items.select("item", F.explode(F.transform(window_hashes(F.col("t"), size), part)).alias("w")).select("item", "w.*")
    items = saved(items.select("item", "item_at", "h", F.explode("keys").alias("found_by"), "item_words"))
    totals = items.groupBy("item").agg(F.count_distinct("h").alias("total"))
    keys = small(items.select("found_by", "h", "item").distinct(), BROADCAST_ROWS)

    windows = docs.select(F.col(id).alias("id"), row_key(id, text).alias("key"), both_hashes(plain_words(F.col(text)), size).alias("all"))
    windows = windows.select("id", "key", F.explode("all").alias("found_by"))
    shared = windows.join(keys, "found_by").groupBy("id", "key", "item").agg(F.count_distinct("h").alias("n"))
    found = saved(shared.join(totals, "item").where(F.col("n") >= min_share * F.col("total")).select("id", "key", "item", (F.col("n") / F.col("total")).alias("share")))

    # Slot values, only in the documents found.
    wanted = small(found.select("key").distinct(), BROADCAST_ROWS)
    again = docs.select(row_key(id, text).alias("key"), F.col(text).alias("text")).join(wanted, "key", "left_semi")
    again = again.select("key", plain_words(F.col("text")).alias("words"))
    again = again.withColumn("t", template_words(F.col("words")))
    # Each window takes its own few words along, never the whole text.
    again = again.withColumn("uncased", window_hashes(uncased_words(F.col("words"), F.col("t")), size))
    hashes = window_hashes(F.col("t"), size)
    window = lambda h, i: F.struct(i.alias("at"), F.array_distinct(F.array(h, F.get("uncased", i))).alias("keys"), F.slice("words", i + 1, size).alias("words"), F.slice("t", i + 1, size).alias("t"))
    again = again.select("key", F.explode(F.transform(hashes, window)).alias("w")).select("key", "w.*")
    again = again.select("key", "at", F.explode("keys").alias("found_by"), "words", "t")
    pairs = again.join(small(items, BROADCAST_ROWS), "found_by").join(found.select("key", F.col("item").alias("_item")).withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & F.col("item").eqNullSafe(F.col("_item")), "left_semi")
    pairs = saved(pairs.select("key", "item", "h", (F.col("at") - F.col("item_at")).alias("shift"), F.arrays_zip("t", "words", "item_words").alias("slots")))
    held = pairs.select("key", "item", "h", F.explode(stretches(F.col("shift"), size)).alias("stretch"))
    held = held.groupBy("key", "item", "stretch").agg(F.count_distinct("h").alias("n")).join(totals, "item").where(F.col("n") >= min_share * F.col("total"))
    slots = pairs.select("key", "item", "shift", F.explode("slots").alias("slot"))
    slots = slots.where(F.col("slot.t").isin(NUMBER, NAME, UNIT)).groupBy("key", "item", "shift", "slot.item_words")
    agree = slots.agg((F.min(F.lower("slot.words")) == F.max(F.lower("slot.words"))).cast("int").alias("same"))
    agree = agree.select("key", "item", "same", F.explode(stretches(F.col("shift"), size)).alias("stretch")).groupBy("key", "item", "stretch").agg(F.avg("same").alias("agree"))
    agree = held.join(agree, ["key", "item", "stretch"], "left").groupBy("key", "item").agg(F.max(F.coalesce("agree", F.lit(1.0))).alias("slots_agree"))
    agree = agree.select(F.col("key").alias("_key"), F.col("item").alias("_item"), "slots_agree")
    both = found.join(agree, (F.col("key") == F.col("_key")) & F.col("item").eqNullSafe(F.col("_item")), "left")
    return both.select("id", "key", "item", "share", F.coalesce("slots_agree", F.lit(1.0)).alias("slots_agree")).where(F.col("slots_agree") >= min_share)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = saved(leaks(docs, benchmark, id, text, **limits).select(F.col("key").alias("_key")).distinct())
    return docs.join(small(found, BROADCAST_ROWS), row_key(id, text) == F.col("_key"), "left_anti")
