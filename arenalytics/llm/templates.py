"""Find benchmark questions in documents, also where their numbers or names were changed.

Texts are rewritten as templates: numbers, names and units become typed placeholders. Windows
of template words are matched by hash. A match shows where an item would lie in a document;
enough of the item must be there, and the words under its placeholders must be replaced
consistently. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .joins import sent_if_small, without

WINDOW = 8  # template words that must match in a row
COVERED = 0.5  # share of an item's distinct template words that must lie around the match
SENT_WINDOWS = 200_000  # windows of all items sent to every executor at most; more are joined by a shuffle

NUMBER, NAME, UNIT = "0", "00", "000"  # numbers become a single 0 first, so the others are free
MARKS = r"[.,'\u2019\u00a0\u202f\u066b\u066c]"  # between digits, they belong to the number
INNER_NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
UNITS = """cm mm km m kg g mg lb lbs oz l ml s sec seconds min minutes hours days weeks months years miles meters metres
    feet inches dollars euros cents percent degrees""".split()


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _with(values: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a struct that is computed once, not again for every element of an array."""
    return F.transform(F.array(values), result)[0]


def template_words(text: Column, more_names: Column | None = None) -> Column:
    """The template of a text as an array of words.

    A number includes its separators and decimals. A name is a capitalised word inside a
    sentence, and the same word, or one of ``more_names``, wherever a sentence starts with it.
    A unit is one of ``UNITS`` after a number. Each word stays one word, so ``plain_words`` has
    the originals at the same places.
    """
    marked = F.regexp_replace(text, rf"\p{{N}}+(?:{MARKS}\p{{N}}+)*", NUMBER)
    marked = F.regexp_replace(marked, INNER_NAME, NAME)
    marked = F.regexp_replace(marked, r"(?<=(?<!\p{L})0 )(?:" + "|".join(UNITS) + r")(?![\p{L}\p{N}])", UNIT)
    names = F.regexp_extract_all(text, F.lit(INNER_NAME), F.lit(0))
    if more_names is not None:
        names = F.concat(names, more_names)

    def replaced(x: Column) -> Column:
        return F.transform(x["words"], lambda w: F.when(
            ((w < "a") | (w >= "{")) & F.array_contains(x["names"], w), NAME).otherwise(F.lower(w)))

    return _with(F.struct(_split(marked).alias("words"), names.alias("names")), lambda x: _with(
        F.struct(x["words"].alias("words"), F.array_intersect(x["words"], x["names"]).alias("names")), replaced))


def plain_words(text: Column) -> Column:
    """The words in lower case; numbers without thousands separators."""
    joined = F.regexp_replace(text, rf"(?<=\p{{N}}){MARKS}(?=\p{{N}}{{3}}(?!\p{{N}}))", "")
    return _split(F.lower(F.regexp_replace(joined, rf"(?<=\p{{N}}){MARKS}(?=\p{{N}})", "d")))


def _windows(words: str) -> Column:
    return F.expr(f"""if(size({words}) < {WINDOW}, cast(array() as array<long>),
        transform(sequence(0, size({words}) - {WINDOW}), i -> xxhash64(slice({words}, i + 1, {WINDOW}))))""")


def _item_windows(items: DataFrame) -> DataFrame:
    """Every window of every item, also as it reads where a sentence's first word is a name.

    A document may show that such a word is a name when the item alone does not.
    """
    text = F.col("item_text")
    capitalised = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"), F.lit(0))
    firsts = F.array_except(capitalised, F.regexp_extract_all(text, F.lit(INNER_NAME), F.lit(0)))
    return (items.where("text is not null").select("item_id", F.col("text").alias("item_text"))
            .select("*", F.explode(F.concat(F.array(F.lit("")), firsts)).alias("first"))
            .select("item_id", template_words(text, F.array("first")).alias("item_words"))
            .select("item_id", "item_words", F.posexplode(_windows("item_words")).alias("item_place", "window"))
            .where(F.expr(f"size(filter(slice(item_words, item_place + 1, {WINDOW}), w -> not startswith(w, '0'))) >= {WINDOW // 2}"))
            .select("item_id", "item_place", "window").distinct())


def find_leaks(docs: DataFrame, items: DataFrame, covered: float = COVERED) -> DataFrame:
    """Columns ``doc_id``, ``item_id`` and ``covered`` for every item found in a document.

    ``items`` has ``item_id`` and ``text``. Items of under eight words say too little to prove a
    leak and are never found, nor are windows of mostly placeholders matched. Null and empty
    texts match nothing; repeated items are each reported. Other columns are ignored.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    looked = (texts.select("doc_id", template_words(F.col("text")).alias("words"))
              .select("doc_id", F.posexplode(_windows("words")).alias("place", "window")))
    places = (looked.join(sent_if_small(_item_windows(items), SENT_WINDOWS), "window")
              .select("doc_id", "item_id", F.expr("greatest(place - item_place, 0)").alias("start")).distinct())
    known = items.where("text is not null").select("item_id", F.col("text").alias("item_text"),
                                                   template_words(F.col("text")).alias("item_words"))
    hits = (texts.join(sent_if_small(places), "doc_id").join(known, "item_id")
            .withColumn("words", template_words(F.col("text")))
            .select("doc_id", "item_id", "item_words", "item_text", F.expr("slice(words, start + 1, size(item_words))").alias("part"),
                    F.when(F.expr("exists(item_words, w -> startswith(w, '0'))"),
                           F.slice(plain_words(F.col("text")), F.expr("start + 1"), F.size("item_words"))).alias("plain")))
    share = F.size(F.array_intersect("part", "item_words")) / F.size(F.array_distinct("item_words"))
    slots = F.expr("""filter(arrays_zip(item_words, item_plain, part, plain),
        x -> startswith(x.item_words, '0') and x.item_words = x.part)""")
    checked = (hits.withColumn("covered", share).where(F.col("covered") >= covered)
               .withColumn("item_plain", F.when(F.col("plain").isNotNull(), plain_words(F.col("item_text"))))
               .withColumn("slots", F.when(F.col("plain").isNotNull(), slots)))
    consistent = F.expr("""slots is null or size(array_distinct(transform(slots, x -> struct(x.item_plain, x.plain))))
        = size(array_distinct(transform(slots, x -> x.item_plain)))""")
    return checked.where(consistent).groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found, with all their columns."""
    return without(docs, find_leaks(docs, items))
