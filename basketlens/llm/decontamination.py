"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units after a number, and capitalised words
inside a sentence turn into typed placeholders, everything else into lower
case. Every window of template words of a document is looked up among those of
the items. Where the two share windows, the document is laid beside the whole
item at each of these places and a few words further on or back, because words
put in or left out move the rest of an item. Enough of the item's template words
must be found at any of the places, and the values in the placeholders must be
consistent, that is, equal values of the item can stand for equal values in the
document. Items that are too short or have too few words for a window are
also found where all their words follow each other unchanged.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import unused_name
from basketlens.llm.shared_files import new_folder
from basketlens.sources.stages import write_and_reload

WINDOW = 8
# Places up to REACH words away from a shared window count too, where RUN words in a row agree (by chance, single words often do).
REACH = 4
RUN = 3
LEAST_AGREEMENT = 0.6
# A window needs this many words that aren't placeholders.
LEAST_WORDS = 4
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = ("percent", "km", "kilometres", "kilometers", "metres", "meters", "miles", "feet", "inches", "cm", "mm", "kg",
         "kilograms", "grams", "pounds", "tons", "litres", "liters", "ml", "gallons", "seconds", "minutes", "hours", "days",
         "weeks", "months", "years", "dollars", "euros", "cents", "degrees")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times inside an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def raw_words(text: Column) -> Column:
    """Words and numbers of a text; capitalised words inside a sentence are marked with ``~``, and several in a row are one name."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", "~")
    return F.regexp_extract_all(marked, F.lit(r"~\p{L}+(?: ~\p{L}+)*|\p{L}+|\p{N}+(?:[.,]\p{N}+)*"), F.lit(0))


def plain_words(text: Column) -> Column:
    """Words and numbers of a text in lower case, whatever stands before them."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|\p{N}+(?:[.,]\p{N}+)*"), F.lit(0))


def template(words: Column) -> Column:
    """Replace numbers, names and units by placeholders."""
    def is_number(word: Column) -> Column:
        return (word >= F.lit("0")) & (word < F.lit(":"))

    def place(word: Column, at: Column) -> Column:
        unit = word.isin(*UNITS) & (at > F.lit(0)) & is_number(F.get(words, at - F.lit(1)))
        return (F.when(is_number(word), NUMBER).when(word.startswith("~"), NAME)
                .when(unit, UNIT).otherwise(F.lower(word)))

    return F.transform(words, place)


def part_hashes(words: Column, use: Callable[[Column], Column]) -> Column:
    """Pass hashes of every four words in a row to ``use``; two of them make up any window of 4 to 8 words."""
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, at: F.xxhash64(h, F.get(hashes, at + F.lit(step))))

    return bind(F.transform(words, lambda word: F.xxhash64(word)), lambda ones: bind(joined(ones, 1), lambda twos: bind(joined(twos, 2), use)))


def part_windows(fours: Column, size: Column) -> Column:
    """Hashes of every window of ``size`` words, 4 to 8, from those of every four words."""
    return F.transform(F.slice(fours, F.lit(1), F.greatest(F.size(fours) - size + F.lit(1), F.lit(0))),
                       lambda h, at: F.xxhash64(h, F.get(fours, at + size - F.lit(4))))


def whole_windows(words: Column, size: Column) -> Column:
    """Hashes of every window of ``size`` words, for items that must be found unchanged."""
    starts = (F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + F.lit(1)))
              .otherwise(F.array().cast("array<int>")))
    return F.transform(starts, lambda at: F.xxhash64(F.lit("whole"), F.slice(words, at, size)))


def window_size(length: Column) -> Column:
    """Words in a window of an item of ``length`` words.

    With one word put in or left out, an item of 11 words or more still has an
    unchanged half, so its windows are no longer than that. In shorter items,
    half the words are too common to tell anything.
    """
    return F.when(length > F.lit(10), F.least(F.lit(WINDOW), F.floor(length / F.lit(2)).cast("int"))).otherwise(F.least(F.lit(WINDOW), length))


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id, length, size, whole, item_at, hash`` of the windows by which items are found."""
    def telling(words: Column) -> Column:
        size = F.col("size")
        hashes = part_hashes(words, lambda fours: part_windows(fours, size))
        return F.filter(F.transform(hashes, lambda h, at: F.struct(F.lit(False).alias("whole"), (at + F.lit(1)).alias("at"), h.alias("hash"))),
                        lambda w: F.size(F.filter(F.slice(words, w["at"], size), lambda word: ~word.startswith("<"))) >= F.lit(LEAST_WORDS))

    plain = F.size("plain")
    whole = F.transform(whole_windows(F.col("plain"), plain), lambda h: F.struct(F.lit(True).alias("whole"), F.lit(1).alias("at"), h.alias("hash")))
    return (items.withColumn("length", F.size("item_words")).withColumn("size", window_size(F.col("length")))
            .withColumn("parts", F.when(F.col("size") >= F.lit(LEAST_WORDS), bind(bind(F.col("item_words"), template), telling))
                        .otherwise(F.slice(whole, 1, 0)))
            .withColumn("all", F.when((F.col("length") <= F.lit(WINDOW)) | (F.size("parts") == F.lit(0)), whole)
                        .otherwise(F.slice("parts", 1, 0)))
            .select("item_id", "length", "size", plain.alias("plain"), F.explode(F.concat("parts", "all")).alias("w"))
            .select("item_id", "length", F.when(F.col("w.whole"), F.col("plain")).otherwise(F.col("size")).alias("size"),
                    "w.whole", F.col("w.at").alias("item_at"), "w.hash"))


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id, item_id, agreement, changed_slots``.

    ``agreement`` is the share of the item's template words found in place,
    ``changed_slots`` the number of placeholders with another value than the
    item's. Items without a word and null texts match nothing; an item of one
    word is found wherever that word stands. Rows that repeat an id are looked
    at one by one and reported once. Other columns are ignored.

    The items, their windows and the places found are written to the shared
    folder first. Spark then knows their size: it sends them to all executors if
    they are small, and shuffles both sides of the join if not. No such table has
    to be computed while tasks that read documents hold all cores, where it
    could wait longer than Spark allows.
    """
    folder = new_folder(docs.sparkSession, "benchmark-items")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    text = F.col(item_text_column)
    items = (items.select(F.col(item_column).alias("item_id"), raw_words(text).alias("item_words"), plain_words(text).alias("plain"))
             .distinct().where(F.size("plain") > 0))
    in_items = write_and_reload(item_windows(items), folder, "windows")
    item_words = write_and_reload(items.select("item_id", F.size("item_words").alias("length"), "item_words").distinct(), folder, "items")
    sizes = in_items.select(F.struct(F.collect_set(F.when(~F.col("whole"), F.col("size"))).alias("parts"),
                                     F.collect_set(F.when(F.col("whole"), F.col("size"))).alias("all"))).scalar()
    in_docs = (docs.select("doc_id", "text", sizes.alias("sizes"))
               .select("doc_id", F.explode(F.concat(
                   bind(bind(raw_words(F.col("text")), template), lambda words: part_hashes(words, lambda fours: F.transform(
                       "sizes.parts", lambda size: part_windows(fours, size)))),
                   F.transform("sizes.all", lambda size: bind(
                       plain_words(F.col("text")), lambda words: whole_windows(words, size))))).alias("hashes"))
               .select("doc_id", F.posexplode("hashes").alias("before", "hash"))
               .select("doc_id", (F.col("before") + F.lit(1)).alias("at"), "hash"))
    # Places less than an item's length apart share a region. Unchanged items are settled and have no place.
    places = (in_docs.join(in_items.drop("size"), "hash")
              .select("doc_id", "item_id", "length", F.when(~F.col("whole"), F.col("at") - F.col("item_at")).alias("shift")).distinct()
              .withColumn("region", F.floor(F.col("shift") / F.col("length")))
              .withColumn("region", F.explode(F.array(F.col("region"), F.col("region") - F.lit(1))))
              .groupBy("doc_id", "item_id", "length", "region").agg(F.sort_array(F.collect_set("shift")).alias("shifts")))
    found = (places.groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.collect_set(F.struct("item_id", "length", "shifts")).alias("places")))
    found = write_and_reload(found, folder, "places")

    def beside(words: Column) -> Column:
        """The document's words around each place where an item may lie; ``skipped`` words of the document come before them."""
        def cut(place: Column) -> Column:
            first = F.greatest(F.coalesce(F.array_min(place["shifts"]), F.lit(0)) - F.lit(REACH), F.lit(0))
            last = F.coalesce(F.array_max(place["shifts"]) + place["length"] + F.lit(REACH), F.lit(0))
            return F.struct(place["item_id"].alias("item_id"), place["length"].alias("length"), place["shifts"].alias("shifts"),
                            first.alias("skipped"), F.slice(words, first + F.lit(1), F.greatest(last - first, F.lit(0))).alias("words"))

        return F.transform("places", cut)

    pairs = (docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")))
             .select("doc_id", F.explode(bind(raw_words(F.col("text")), beside)).alias("p")).select("doc_id", "p.*")
             .join(item_words, ["item_id", "length"]))
    return judge(pairs)


def judge(pairs: DataFrame) -> DataFrame:
    """Compare items with the words around them, position by position, at all places together."""
    def positions(ours: Column, theirs: Column, near: Column) -> Column:
        """Each item position found at any place: its template word, its value and the document's values there."""
        def position(word: Column, at: Column) -> Column:
            def same(shift: Column, step: int = 0) -> Column:
                return F.get(ours, at + shift + F.lit(step)) == F.get(theirs, at + F.lit(step))

            def in_run(shift: Column) -> Column:
                runs = [[same(shift, step) for step in range(first, first + RUN) if step] for first in range(1 - RUN, 1)]
                return reduce(or_, [reduce(and_, run) for run in runs])

            places = F.filter(near, lambda n: same(n["shift"]) & (n["shared"] | in_run(n["shift"])))
            return F.struct(word.alias("word"), F.get(F.col("item_words"), at).alias("value"),
                            F.transform(places, lambda n: F.get(F.col("words"), at + n["shift"])).alias("ours"))

        return F.filter(F.transform(theirs, position), lambda p: F.size(p["ours"]) > F.lit(0))

    around = F.array_distinct(F.flatten(F.transform("shifts", lambda s: F.sequence(s - F.lit(REACH), s + F.lit(REACH)))))
    near = F.transform(around, lambda s: F.struct((s - F.col("skipped")).alias("shift"), F.array_contains("shifts", s).alias("shared")))
    found = bind(template(F.col("words")), lambda ours: bind(template(F.col("item_words")), lambda theirs: bind(
        near, lambda n: positions(ours, theirs, n))))

    def consistent(slots: Column) -> Column:
        return F.forall(slots, lambda a: F.exists(a["ours"], lambda value: F.forall(
            slots, lambda b: (b["value"] != a["value"]) | F.array_contains(b["ours"], value))))

    def verdict(found: Column) -> Column:
        return bind(F.filter(found, lambda p: p["word"].startswith("<")), lambda slots: F.struct(
            (F.size(found) / F.col("length")).alias("agreement"), consistent(slots).alias("consistent"),
            F.size(F.filter(slots, lambda p: ~F.array_contains(p["ours"], p["value"]))).alias("changed_slots")))

    unchanged = F.struct(F.lit(1.0).alias("agreement"), F.lit(True).alias("consistent"), F.lit(0).alias("changed_slots"))
    return (pairs.select("doc_id", "item_id", F.when(F.size("shifts") == F.lit(0), unchanged).otherwise(bind(found, verdict)).alias("v"))
            .where((F.col("v.agreement") >= LEAST_AGREEMENT) & F.col("v.consistent"))
            .groupBy("doc_id", "item_id")
            .agg(F.max("v.agreement").alias("agreement"), F.min("v.changed_slots").alias("changed_slots")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns are unchanged.

    The ids to drop are written first, so that no text is shuffled if they are few.
    """
    leak = unused_name(docs, "leak")
    found = contaminated(docs, items, id_column, text_column).select(F.col("doc_id").alias(leak)).distinct()
    found = write_and_reload(found, new_folder(docs.sparkSession, "benchmark-items"), "leaks")
    return docs.join(found, F.col(f"`{id_column}`").eqNullSafe(F.col(leak)), "left_anti")
