"""Find benchmark items in documents, also when their numbers or names were changed.

Both sides are brought to templates: numbers become <num>, measures after a
number <unit>, and capitalised words inside a sentence <name>.  Windows of
five template words are hashed and joined.  An item counts as present when
most of its windows occur in a document and the slots agree: one value of the
item must stand for one value of the document throughout a passage, as it does
when somebody changed the parameters of a question, and doesn't when two texts
merely have the same build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.staging import written

WINDOW = 5
THRESHOLD = 0.8
LEAST_LITERAL = 2
BROADCAST_WINDOWS = 500_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent degree degrees dollar dollars cent cents euro euros km/h mph watt watts volt volts"
).split()
NAME = r"\p{Lu}(?<=[\p{Ll}0-9,;] \p{Lu})\p{Ll}+"  # a capital after a word that doesn't end a sentence
NUMBER = r"[0-9][0-9.,:/]*(?<=[0-9])"
UNIT = r"<num> (?:" + "|".join(UNITS) + r")(?![^\s.,;:!?])"
BETWEEN_WORDS = r"[\x20\x09-\x0D.,;:!?\"()\[\]{}]+"


def plain_words(text: Column) -> Column:
    """The words as written, without punctuation; word i matches template word i.

    A number such as 1,000 is one word, so its inner marks go first.
    """
    return F.array_remove(F.split(F.regexp_replace(text, r"(?<=[0-9])[.,:/](?=[0-9])", "_"), BETWEEN_WORDS), "")


def template_words(text: Column) -> Column:
    """Lower-cased words with typed placeholders for names, numbers and units."""
    named = F.regexp_replace(text, NAME, "<name>")
    counted = F.regexp_replace(named, NUMBER, "<num>")
    return F.array_remove(F.split(F.lower(F.regexp_replace(counted, UNIT, "<num> <unit>")), BETWEEN_WORDS), "")


def _windows(df: DataFrame, words: str) -> DataFrame:
    """One row per window of an array column: its place and hash.

    Only places are exploded; the hash reads the array inside the same
    generated code, so no window is ever built as an array.
    """
    places = F.expr(f"if(size({words}) < {WINDOW}, array(), sequence(0, size({words}) - {WINDOW}))")
    keep = [c for c in df.columns if c != words]
    window = F.xxhash64(*[F.get(words, F.col("place") + k) for k in range(WINDOW)])
    return df.select("*", F.explode(places).alias("place")).select(*keep, "place", window.alias("window"))


def _slots(df: DataFrame, value: str) -> DataFrame:
    """One row per placeholder: its place in the text and what stands there."""
    pairs = F.arrays_zip(F.col("template"), F.col("plain"))
    return (
        df.select(*[c for c in df.columns if c not in ("template", "plain")], F.posexplode(pairs).alias("place", "word"))
        .filter(F.col("word.template").isin("<name>", "<num>", "<unit>"))
        .select("*", F.lower("word.plain").alias(value), F.col("word.template").alias("kind"))
        .drop("word")
    )


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark (item, item_place, window, n_windows) with enough words of their own."""
    words = items.select("item", template_words(F.col("item_text")).alias("template"))
    literal = F.expr(
        f"filter(sequence(0, size(template) - {WINDOW}), i -> size(filter(slice(template, i + 1, {WINDOW}), w -> w not in ('<name>', '<num>', '<unit>'))) >= {LEAST_LITERAL})"
    )
    telling = words.filter(F.size("template") >= WINDOW).select("item", literal.alias("telling"))
    found = _windows(words, "template").join(telling, "item").filter(F.array_contains("telling", F.col("place")))
    return found.select("item", F.col("place").alias("item_place"), "window", F.size("telling").alias("n_windows"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Pairs of documents and benchmark items found in them.

    Returns id_col, item_col, coverage (share of the item's windows that the
    document has) and consistency (share of the item's slots whose value
    stands for one value only; 1 without slots), both at least ``threshold``.  Null
    texts match nothing.  Items under five words, or without a window of at
    least two literal words, could match by chance and are never reported.
    Repeated rows of either side give one pair.  Rows without an id are left
    out.  Other columns are not looked at.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).filter("item is not null").distinct()
    wanted = written(item_windows(items), "item_windows")
    known = wanted.select("window").distinct()
    small = F.broadcast if wanted.count() <= BROADCAST_WINDOWS else lambda df: df
    hits = _windows(source.select("id", template_words(F.col("text")).alias("template")), "template").join(small(known), "window", "left_semi")
    hits = written(hits.select("id", "place", "window"), "window_hits")
    met = hits.join(small(wanted), "window").groupBy("id", "item", "n_windows").agg(
        F.count_distinct("item_place").alias("n"), F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")
    )
    found = written(
        met.select("id", "item", (F.col("n") / F.col("n_windows")).alias("coverage"), "shifts").filter(F.col("coverage") >= threshold), "found"
    )
    both = [template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain")]
    few = found.select("id").distinct()
    few = F.broadcast(few) if found.count() <= BROADCAST_WINDOWS else few
    doc_slots = _slots(source.join(few, "id", "left_semi").select("id", *both), "doc_value")
    item_slots = _slots(items.withColumnRenamed("item_text", "text").select("item", *both), "item_value").withColumnRenamed("place", "item_place")
    aligned = (
        found.select("id", "item", F.explode("shifts").alias("shift"))
        .join(small(item_slots), "item")
        .withColumn("place", F.col("item_place") + F.col("shift"))
        .join(doc_slots, ["id", "place", "kind"])
    )
    # A slot is judged where most of the item's slots are found with it, not where a few words match by chance.
    passage = Window.partitionBy("id", "item", "shift")
    widest = Window.partitionBy("id", "item", "item_place").orderBy(F.desc("n_slots"), "shift")
    judged = aligned.withColumn("n_slots", F.count(F.lit(1)).over(passage)).withColumn("choice", F.row_number().over(widest)).filter("choice = 1")
    one_to_one = (
        judged.groupBy("id", "item", "shift", "item_value")
        .agg(F.count_distinct("doc_value").alias("n_values"), F.count(F.lit(1)).alias("n"))
        .groupBy("id", "item")
        .agg((F.sum(F.when(F.col("n_values") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("consistency"))
    )
    return (
        found.drop("shifts")
        .join(one_to_one, ["id", "item"], "left")
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
        .filter(F.col("consistency") >= threshold)
    )
