"""Benchmark items in documents, also when names, numbers or units were exchanged.

A text becomes a template: capitalised words, numbers and the units after them turn into
typed placeholders, everything else into lower-case words. Template windows of five words
are joined by hash, and so are the same windows with their names left as words, since text in
capitals or in small letters does not show what a name is. A document leaks an item if it holds at least 80 % of the item's
windows and its slots are consistent: a value of the item stands for the same value
throughout a passage. Windows with fewer than two plain words tell nothing; an item that
has no others, or fewer than five words, is leaked where all its words stand in a row.

A document is first read in steps of five words. A passage that keeps 80 % of an item's
windows has nine words in a row unchanged, unless the item is very short, and so holds a
whole step. Very short items are looked for at every word, and so are items whose telling
windows leave out some of the five places at which a step may meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import stored
from rillet.llm.texts import bound, read_table

WINDOW = 5
SHARE = 0.8
CONSISTENT = 0.8
SHORT_ITEM = 10
BROADCAST_WINDOWS = 500_000
UNITS = ("km|cm|mm|m|kg|g|mg|lb|lbs|oz|l|ml|s|ms|min|h|hours|minutes|seconds|days|weeks|months|years"
         "|miles|meters|metres|feet|inches|mph|percent|dollars|euros|usd|eur|degrees")


def valued_words(text: Column) -> Column:
    """The template with its values, as words parted by single blanks.

    Names start with @, numbers with # and units with %; a null text has no word.
    """
    t = F.translate(F.coalesce(text, F.lit("")), "@#%", "   ")
    t = F.regexp_replace(t, r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})", "@$0")
    numbered = F.regexp_replace(t, r"(?<=[0-9])[.,](?=[0-9])", "")
    numbered = F.regexp_replace(numbered, "[0-9]+", " #$0 ")
    numbered = F.regexp_replace(numbered, rf"(#[0-9]+ +)(?=(?i:{UNITS})(?!\p{{L}}))", "$1%")
    t = F.when(t.rlike("[0-9]"), numbered).otherwise(t)
    return F.trim(F.regexp_replace(F.lower(t), r"[^\p{L}0-9@#%]+", " "))


def template(valued: Column) -> Column:
    return F.regexp_replace(valued, "([@#%])[^ ]*", "$1")


def caseless(valued: Column) -> Column:
    """The template with names as words, which is the same in capitals and small letters."""
    return F.regexp_replace(as_words(valued), "([#%])[^ ]*", "$1")


def as_words(valued: Column) -> Column:
    """Names without their sign; a sharp s is spelled out, as capitals do."""
    return F.replace(F.translate(valued, "@", ""), F.lit("\u00df"), F.lit("ss"))


def windows(valued: Column) -> Column:
    """Every window: its place, template, caseless form and words."""
    def cut(w: Column) -> Column:
        places = F.when(F.size(w["words"]) >= WINDOW, F.sequence(F.lit(1), F.size(w["words"]) - WINDOW + 1)
                        ).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.array_join(F.slice(w["template"], i, WINDOW), " ").alias("window"),
            F.array_join(F.slice(w["caseless"], i, WINDOW), " ").alias("caseless"),
            F.slice(w["words"], i, WINDOW).alias("words")))

    return bound(valued, lambda v: bound(F.struct(
        F.split(v, " ").alias("words"), F.split(template(v), " ").alias("template"),
        F.split(caseless(v), " ").alias("caseless")), cut))


def telling(window: Column) -> Column:
    return window.rlike(r"(^| )[^@#% ]+ (.* )?[^@#% ]+( |$)")


def forms(window: Column) -> Column:
    """Hashes that tell a window: of its template and, if it holds names, of its caseless form."""
    return F.array_distinct(F.array(F.xxhash64(window["window"]), F.xxhash64(window["caseless"])))


def steps(whole: Column, every_word: bool) -> Column:
    """Windows in steps of WINDOW words, with the `first` word that their steps start from.

    That is the text's first word alone or each of its first words, which gives all windows.
    """
    step = F.lit(rf"(?:[^ ]+ ){{{WINDOW - 1}}}[^ ]+")

    def starting(k: int) -> Column:
        rest = F.regexp_replace(whole, rf"^(?:[^ ]+ ){{{k}}}", "") if k else whole
        return F.transform(F.regexp_extract_all(rest, step, F.lit(0)),
                           lambda w: F.struct(w.alias("window"), F.lit(k).alias("first")))

    return F.flatten(F.array(*map(starting, range(WINDOW if every_word else 1))))


def literal(valued: Column) -> Column:
    """The words with their values, between blanks."""
    return F.concat(F.lit(" "), F.translate(as_words(valued), "#%", ""), F.lit(" "))


def starts(words: Column, size: int) -> Column:
    """Every run of `size` words, each once."""
    run = rf"(?<= )(?=((?:[^ ]+ ){{{size}}}))"
    return F.array_distinct(F.regexp_extract_all(words, F.lit(run), F.lit(1)))


def verbatim_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """row, doc_id and item_id where a document holds all words of an item in a row.

    Documents are joined by the first words of an item, at most WINDOW, and then searched
    for the whole of it.
    """
    asked = items.withColumn("start", F.regexp_extract("words", rf"^ ((?:[^ ]+ ){{1,{WINDOW}}})", 1))
    sizes = [r[0] for r in asked.select(F.size(F.split("start", " ")) - 1).distinct().collect()]
    texts = docs.select("row", "doc_id", literal(valued_words(F.col("text"))).alias("held"))
    runs = texts.select("row", F.explode(F.concat(*[starts(F.col("held"), n) for n in sizes])).alias("start"))
    wanted = (runs.join(asked, "start").select("row", "item_id", "words").distinct()
              .groupBy("row").agg(F.collect_list(F.struct("item_id", "words")).alias("wanted")))
    return (texts.join(wanted, "row")
            .select("row", "doc_id", F.explode(F.filter(
                "wanted", lambda w: F.contains(F.col("held"), w["words"]))).alias("item"))
            .select("row", "doc_id", "item.item_id"))


def row_key() -> Column:
    """Equal for repeated rows only; also set where doc_id is null."""
    return F.xxhash64("doc_id", "text")


def leaking_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Row key and doc_id of documents with the items they leak, as `leaks` describes."""
    items = items.select("item_id", valued_words(F.col("text")).alias("valued")).where("valued != ''")
    items = items.withColumn("windows", F.filter(windows(F.col("valued")), lambda w: telling(w["window"])))
    untold = stored(items.where(F.size("windows") == 0).select(
        "item_id", literal(F.col("valued")).alias("words")).distinct(), "verbatim-items")
    asked = items.select("item_id", F.explode("windows").alias("w")).select(
        "item_id", F.explode(forms(F.col("w"))).alias("hash"), F.xxhash64("w.window").alias("item_template"),
        F.col("w.place").alias("item_place"), F.col("w.words").alias("item_words")).distinct()
    asked = stored(asked, "benchmark-windows")
    sizes = asked.groupBy("item_id").agg(F.countDistinct("item_place").alias("n_windows"))
    # A step meets a passage at any of WINDOW places, and has to find a telling window there.
    met = F.countDistinct(F.col("item_place") % WINDOW)
    loose = stored(asked.groupBy("item_id").agg(met.alias("met"), F.countDistinct("item_place").alias("n")).select(
        "item_id", ((F.col("met") < WINDOW) | (F.col("n") <= SHORT_ITEM - WINDOW)).alias("loose")), "loose-items")
    every_word = not loose.where("loose").isEmpty()
    # Items are few beside documents; beyond the checked size Spark shuffles both sides.
    hint = F.broadcast if asked.count() <= BROADCAST_WINDOWS else lambda frame: frame

    docs = docs.select("doc_id", "text", row_key().alias("row"))
    valued = docs.select("row", valued_words(F.col("text")).alias("valued"))
    valued = valued.select("row", template(F.col("valued")).alias("template"),
                           caseless(F.col("valued")).alias("caseless"))
    pairs = stored(valued.select("row", F.explode(F.concat(
                       steps(F.col("template"), every_word), steps(F.col("caseless"), every_word))).alias("w"))
                   .select("row", F.xxhash64("w.window").alias("hash"), F.col("w.first").alias("first"))
                   .join(hint(asked.select("item_id", "hash").distinct().join(loose, "item_id")), "hash")
                   .where(F.col("loose") | (F.col("first") == 0))
                   .select("row", "item_id").distinct(), "leak-candidates")
    texts = docs.join(pairs.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"])
    held = texts.select("row", "doc_id", F.explode(windows(valued_words(F.col("text")))).alias("w"))
    # Windows that agree in both forms are met twice; the template stands for both.
    matched = (held.select("*", F.xxhash64("w.window").alias("template"), F.explode(forms(F.col("w"))).alias("hash"))
               .join(hint(asked), "hash")
               .where((F.col("hash") == F.col("item_template")) | (F.col("template") != F.col("item_template")))
               .join(pairs, ["row", "item_id"], "left_semi"))
    matched = matched.withColumn("shift", F.col("w.place") - F.col("item_place"))

    # A value of the item may stand for one value only within a passage, which is where the
    # places in document and item differ by the same number. Other passages do not count.
    slots = F.filter(F.arrays_zip(F.col("item_words").alias("of"), F.col("w.words").alias("is")),
                     lambda z: z["of"].rlike("^[@#%]"))
    slots = F.transform(slots, lambda z: F.struct(as_words(z["of"]).alias("of"), as_words(z["is"]).alias("is")))
    passage = ["row", "item_id", "shift"]
    values = (matched.select(*passage, F.explode(slots).alias("slot"))
              .groupBy(*passage, "slot").count()
              .groupBy(*passage, F.col("slot.of").alias("of"))
              .agg((F.max("count") / F.sum("count")).alias("agreed"),
                   F.max(F.col("slot.of") != F.col("slot.is")).alias("other"))
              .groupBy(*passage).agg(F.min("agreed").alias("agreed"), F.max("other").alias("other")))
    covered = (matched.select(*passage, "doc_id", "item_place").join(values, passage, "left")
               .where(F.coalesce("agreed", F.lit(1.0)) >= CONSISTENT)
               .groupBy("row", "doc_id", "item_id").agg(
                   F.countDistinct("item_place").alias("matched"), F.max("other").alias("other")))
    found = (covered.join(hint(sizes), "item_id").withColumn("share", F.col("matched") / F.col("n_windows"))
             .where(F.col("share") >= SHARE)
             .select("row", "doc_id", "item_id", "n_windows", "matched", "share", "other"))
    if untold.isEmpty():
        return found
    one = F.lit(1).cast("long")
    return found.unionByName(verbatim_rows(docs, untold).select(
        "*", one.alias("n_windows"), one.alias("matched"), F.lit(1.0).alias("share"), F.lit(False).alias("other")))


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, n_windows, matched, share and reworded for every leaked item.

    A row for each pair, also if rows of either table repeat. Texts and items that are
    null or have no word leak nothing. An item that is looked for as a whole counts as one
    window. `reworded` tells that a name, number or unit differs. Other columns are left out.
    """
    return leaking_rows(docs, items).groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.max("matched").alias("matched"),
        F.max("share").alias("share"), F.max(F.coalesce("other", F.lit(False))).alias("reworded"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs that leak no item, with all their columns."""
    found = leaking_rows(docs, items).select(F.col("row").alias("leaking_row")).distinct()
    return docs.join(found, row_key() == found["leaking_row"], "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items that documents leak."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
