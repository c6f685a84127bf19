"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every one of the samples a
word draws two gamma variates and a uniform one from a hash of the word alone, and the
word with the least resulting value is the sample. Two texts agree on a sample with a
chance equal to their generalised Jaccard similarity, the sum of the lesser counts over
the sum of the greater ones, so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

SAMPLES = 32
# Samples drawn at once.
ROUND = 4
WHITESPACE = " \t\n\x0b\x0c\r"
# Documents meet their neighbours in stretches of 2 ** STRETCH_BITS ids.
STRETCH_BITS = 9


def _draw_samples(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For each word and round, ``ROUND`` values whose low 16 bits name the sample.

    Done in small steps: each becomes one compiled method, and long ones would not be compiled.
    """
    every = range(ROUND)
    # Twelve bits of a hash make one number between 0 and 1; minus the log of a product of two is a gamma variate.
    uniform = lambda i, n: (F.shiftrightunsigned(f"_bits{i}", 12 * n).bitwiseAND(F.lit(4095)) + F.lit(0.5)) / F.lit(4096.0)
    gamma = lambda i, n: -F.ln(uniform(i, n) * uniform(i, n + 1))
    base = [*keys, "_round"]
    drawn = counts.select(
        *base, F.ln("_count").alias("_log"), *[F.xxhash64("_round", F.lit(i), "_word").alias(f"_bits{i}") for i in every]
    )
    drawn = drawn.select("*", *[gamma(i, 0).alias(f"_rate{i}") for i in every])
    drawn = drawn.select(
        "*", *[F.floor(F.col("_log") / F.col(f"_rate{i}") + uniform(i, 4)).alias(f"_level{i}") for i in every]
    )
    value = lambda i: F.ln(gamma(i, 2)) - F.col(f"_rate{i}") * (F.col(f"_level{i}") - uniform(i, 4) + 1)
    name = lambda i: (F.col(f"_bits{i}") + F.col(f"_level{i}") * 40503).bitwiseAND(F.lit(0xFFFF))
    return drawn.select(
        *base,
        *[F.shiftleft((value(i) * float(1 << 26)).cast("long"), 16).bitwiseOR(name(i)).alias(f"_value{i}") for i in every],
    )


def fingerprint(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``samples``, an array of ``SAMPLES`` numbers, for each row of ``texts``.

    Words are runs of characters other than white space. Null and empty texts, and
    those of white space alone, count as one empty word, so they are alike and
    unlike all others. The keys name a row; rows with equal keys are taken
    together. Where ``texts`` is already partitioned by some of the keys, nothing
    is shuffled.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE)), r"[\x20\x09-\x0D]+")
    counts = (
        texts.select(*keys, F.explode(words).alias("_word"))
        .select(*keys, F.xxhash64("_word").alias("_word"))
        .groupBy(*keys, "_word")
        .agg(F.count("*").alias("_count"))
    )
    rounds = counts.withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // ROUND - 1))))
    least = _draw_samples(rounds, keys).groupBy(*keys, "_round").agg(
        *[F.min(f"_value{i}").alias(f"_value{i}") for i in range(ROUND)]
    )
    names = F.array(*[F.col(f"_value{i}").bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(ROUND)])
    ordered = F.array_sort(F.collect_list(F.struct("_round", names.alias("names"))))
    return least.groupBy(*keys).agg(F.flatten(ordered["names"]).alias("samples"))


def likeness(a: str, b: str) -> Column:
    """The share of samples on which two fingerprints agree: their estimated similarity."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(samples: str) -> Column:
    """A fingerprint in hex, four digits for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def next_ids(documents: DataFrame) -> DataFrame:
    """doc_id and next_id, the next lower doc_id; after the lowest comes the highest.

    Ids are sorted in parts of their range, and only the highest id of each part is
    looked at across parts.
    """
    spark = documents.sparkSession
    path = f"{run_folder(spark, 'neighbours')}/ids"
    ids = documents.select("doc_id").where("doc_id is not null").repartitionByRange("doc_id")
    ids.select("doc_id", F.spark_partition_id().alias("part")).write.parquet(path)
    ids = spark.read.parquet(path)
    tops = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    lower = F.lag("top").over(Window.orderBy("part"))
    highest = F.max("top").over(Window.partitionBy())
    tops = tops.select("part", F.coalesce(lower, highest).alias("following"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return (
        ids.select("doc_id", "part", inside.alias("inside"))
        .join(F.broadcast(tops), "part")
        .select("doc_id", F.coalesce("inside", "following").alias("next_id"))
    )


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document (doc_id, text) and an edited copy of it, and compare.

    The copy has its second half replaced by the start of the next document, by
    falling doc_id. ``near_edited`` and ``near_next`` are the likeness of a
    document's fingerprint to that of its copy and of the next document. Rows
    without a doc_id have no next document and are left out.
    """
    documents = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    stretch = lambda column: F.shiftright(column, STRETCH_BITS)
    # Texts meet the next one in their stretch; the last of a stretch meets a guest from another.
    across = next_ids(documents).where(
        (stretch("doc_id") != stretch("next_id")) | (F.col("next_id") >= F.col("doc_id"))
    )
    guests = across.select(F.col("next_id").alias("doc_id"), stretch("doc_id").alias("stretch")).distinct()
    # Written, so that Spark knows their size and broadcasts them only while they are few.
    path = f"{run_folder(documents.sparkSession, 'guests')}/ids"
    guests.write.parquet(path)
    guests = documents.sparkSession.read.parquet(path)
    rows = documents.select(stretch("doc_id").alias("stretch"), F.lit(False).alias("guest"), "doc_id", "text").unionByName(
        documents.join(guests, "doc_id").select("stretch", F.lit(True).alias("guest"), "doc_id", "text")
    )
    order = Window.partitionBy("stretch").orderBy("guest", F.desc("doc_id"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    start = F.left(F.col("text"), F.char_length("text") - half)
    edited = F.concat(start, F.left(F.coalesce(F.lead("text").over(order), F.lit("")), half))
    pairs = rows.repartition("stretch").withColumn("edited", edited)

    row = ["stretch", "guest", "doc_id"]
    both = pairs.select(*row, F.posexplode(F.array("text", "edited")).alias("copy", "text"))
    prints = fingerprint(both, [*row, "copy"], "text")
    prints = prints.groupBy(*row).agg(
        F.max(F.when(F.col("copy") == 0, F.col("samples"))).alias("own"),
        F.max(F.when(F.col("copy") == 1, F.col("samples"))).alias("of_edited"),
    )
    facts = pairs.select(*row, F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return (
        facts.join(prints, row)
        .withColumn("of_next", F.lead("own").over(order))
        .where("not guest")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text("own").alias("fingerprint"),
            as_text("of_edited").alias("edited_fingerprint"),
            likeness("own", "of_edited").alias("near_edited"),
            likeness("own", "of_next").alias("near_next"),
        )
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with edited copies and neighbours."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
