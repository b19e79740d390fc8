"""Training texts that hold passages of benchmark items.

Spaced seeds find them: masks over a few neighbouring words leave some of the words out, so a
replaced word spoils only the seeds that look at it.  Seeds of all training texts are joined with
those of the benchmark.  Around each hit the item is laid over the text and all its words are
compared, which tolerates replaced words; hits at several offsets also bridge inserted ones.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1: the word counts, 0: any word may stand there.
MASKS = ("11011011", "11101101")
_SPAN = len(MASKS[0])
MOST_BROADCAST_SEEDS = 2_000_000   # about 100 MB in each executor


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _seeds(words: Column) -> Column:
    """Hashes of all masks at all places: those of place p are at len(MASKS) * p and after."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def at_places(h: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(h) - _SPAN), lambda p: F.array(*(
            F.xxhash64(F.lit(k), *(F.get(h, p + i) for i, c in enumerate(mask) if c == "1"))
            for k, mask in enumerate(MASKS)))))

    # The one-element transform names the array of hashes, so that it is made once a text.
    return F.when(F.size(words) >= _SPAN, F.flatten(F.transform(F.array(hashes), at_places)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.6, least_stretch: int = 20,
                       id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """(``doc_id``, ``item_id``, ``matched``, ``item_words``, ``stretch``) of every text that quotes an item.

    A text quotes an item if at least ``least_share`` of the item's words stand in it in place, or if
    a stretch around a hit scores ``least_stretch`` or more: 1 for each word in place, less 4 for each
    other one.  So half of a long item counts too.  Case and punctuation do not count.  Items of fewer
    than 8 words are too short to tell a copy from chance and are not looked for; null and empty texts
    hold nothing.  Every row of a repeated text or id is reported.  Other columns are not read.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("item")).distinct()
    seeds = items.select("item_id", F.posexplode(_seeds(F.col("item"))).alias("at", "seed")).select(
        "item_id", F.floor(F.col("at") / len(MASKS)).cast("int").alias("item_at"), "seed").distinct()
    if seeds.count() <= MOST_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(text_col)).alias("text_key"))
    # Equal texts share a key; texts that only share the key are told apart when words are compared.
    placed = texts.select("text_key", F.posexplode(_seeds(_words(F.col("text")))).alias("at", "seed"))
    offsets = (placed.join(seeds, "seed")
               .select("text_key", "item_id",
                       (F.floor(F.col("at") / len(MASKS)).cast("int") - F.col("item_at")).alias("offset"))
               .groupBy("text_key", "item_id").agg(F.collect_set("offset").alias("offsets")))
    # All items of a text are compared in one row, so that the text travels once.
    wanted = (offsets.join(items, "item_id")
              .groupBy("text_key").agg(F.collect_list(F.struct("item_id", "item", "offsets")).alias("wanted")))

    def compare(words: Column, want: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(want["item"]) - 1)

        def in_place(i: Column, offset: Column) -> Column:
            return F.coalesce(F.get(words, i + offset) == F.get(want["item"], i), F.lit(False))

        def stretch(offset: Column) -> Column:
            none = F.struct(F.lit(0).alias("here"), F.lit(0).alias("best"))

            def extend(so_far: Column, i: Column) -> Column:
                here = F.greatest(F.lit(0), so_far["here"] + F.when(in_place(i, offset), 1).otherwise(-4))
                return F.struct(here.alias("here"), F.greatest(so_far["best"], here).alias("best"))

            return F.aggregate(places, none, extend, lambda end: end["best"])

        matched = F.filter(places, lambda i: F.exists(want["offsets"], lambda o: in_place(i, o)))
        return F.struct(want["item_id"].alias("item_id"), F.size(matched).alias("matched"), F.size(want["item"]).alias("item_words"),
                        F.array_max(F.transform(want["offsets"], stretch)).alias("stretch"))

    # The one-element array names the words, so that they are cut once a text.
    compared = F.flatten(F.transform(F.array(_words(F.col("text"))), lambda words: F.transform(
        "wanted", lambda want: compare(words, want))))
    return (texts.join(wanted, "text_key").select("doc_id", F.explode(compared).alias("found")).select("doc_id", "found.*")
            .where((F.col("matched") >= least_share * F.col("item_words")) | (F.col("stretch") >= least_stretch)))


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame,
                            text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    texts = docs.select(F.xxhash64(text_col).alias("_text_key"), F.col(text_col).alias("text"))
    found = benchmark_overlaps(texts, benchmark, id_col="_text_key").select(F.col("doc_id").alias("_text_key"))
    return (docs.withColumn("_text_key", F.xxhash64(text_col))
            .join(found.distinct(), "_text_key", "left_anti").select(*docs.columns))
