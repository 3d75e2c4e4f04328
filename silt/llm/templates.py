"""Removal of recurring lines by log templates.

Lines are parsed as log parsers do: a tree of fixed depth sorts them by their number of tokens and
their leading tokens.  Within a leaf, a template holds all tokens but one or two runs that may vary,
and numbers count as variable everywhere, so "Posted by Ann on 3 May" and "Posted by Bob on 12 June"
are one template.  A template that recurs in several different texts is boilerplate, and its lines are
dropped.  All of it is DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.tables import saved, saved_alone
from silt.operators.lookup import maybe_broadcast
from silt.sources.tables import read_table

LEADING_TOKENS = 2
# Runs that may vary: each of so many equal parts of what follows the leading tokens, or any two of so many.
VARIABLE_RUNS, VARIABLE_PAIRS = 3, 4
MIN_TEXTS = 3
# Lines of fewer tokens, and lines that differ in two runs, can be alike by chance and must recur in more texts.
MIN_TOKENS, LOOSE_TEXTS = 4, 10
# Lines, and runs of neighbouring lines, of more words than this can't recur by chance: two texts are enough.
LONG_WORDS = 50
# Lines of a run are at most so many places apart, as blank lines and lines that recur elsewhere can stand between them.
RUN_STEP = 3
# A text of which more than this share recurs elsewhere counts as a copy.
COPIED = 0.75


def with_templates(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by its number of ``words`` and each ``template`` that it fits, with numbers masked.

    A template is a hash, and ``loose`` when lines can fit it by chance.  A short line without a
    letter has none: numbers, rules and brackets are a text's data and form.
    """
    names = [name for name in lines.columns if name != "line"]
    count, token = F.size("token"), F.col("token")
    rest = F.greatest(count - LEADING_TOKENS, F.lit(0))

    def hashes(parts: int) -> list[Column]:
        cuts = [F.lit(LEADING_TOKENS) + F.floor(rest * part / parts).cast("int") for part in range(parts + 1)]
        return [F.xxhash64(F.slice(token, start + 1, end - start)).alias(f"part_{parts}_{k}") for k, (start, end) in enumerate(pairwise(cuts))]

    def template(loose: bool, *parts: Column | str) -> Column:
        return F.struct(F.xxhash64("words", *parts).alias("template"), F.lit(loose).alias("loose"))

    def without(parts: int, varying: int) -> list[Column]:
        return [template(varying > 1, F.lit(parts), *[F.lit(k) for k in kept], "leading", *[f"part_{parts}_{k}" for k in kept])
                for kept in combinations(range(parts), parts - varying)]

    # one step after the other, so that each part is hashed once
    cut = (lines.withColumn("token", F.array_remove(F.split("line", r"\s+"), ""))
           .select(*names, count.alias("words"), F.col("line").rlike(r"\p{L}").alias("has_letter"), F.xxhash64("token").alias("whole"),
                   F.xxhash64(F.slice(token, 1, LEADING_TOKENS)).alias("leading"), *hashes(VARIABLE_RUNS), *hashes(VARIABLE_PAIRS)))
    words = F.col("words")
    fits = (F.when(words < MIN_TOKENS, F.when(F.col("has_letter"), F.array(template(True, "whole"))))
            # a short line has nothing that could vary
            .when(words <= 2 * LEADING_TOKENS, F.array(template(False, "whole")))
            .otherwise(F.array(*without(VARIABLE_RUNS, 1), *without(VARIABLE_PAIRS, 2))))
    return cut.select(*names, "words", F.explode(fits).alias("fits")).select(*names, "words", "fits.*")


def with_sources(hits: DataFrame) -> DataFrame:
    """Add to each row the ``source`` that its text counts as: itself or, for a copy, the text that it shares most with.

    A copy is a text most of which recurs elsewhere.  Near copies share one source, and so does an
    excerpt with the text around it, so what only they have in common doesn't count as recurring.
    """
    lines = hits.select("text_key", "place", "size", "total").distinct()
    copies = saved(lines.groupBy("text_key").agg((F.sum("size") > COPIED * F.first("total")).alias("copy"))
                   .where("copy"), "copies")
    marked = saved(hits.join(maybe_broadcast(copies), "text_key", "left").withColumn("copy", F.col("copy").isNotNull()), "marked")
    # texts of their own come before copies
    homes = marked.groupBy("template").agg(F.min(F.struct("copy", "text_key")).alias("home")).select("template", "home.text_key")
    homes = saved(homes.withColumnRenamed("text_key", "home"), "homes")
    shared = (marked.where("copy").join(maybe_broadcast(homes), "template")
              .groupBy("text_key", "home").agg(F.sum("size").alias("size")))
    sources = saved(shared.groupBy("text_key").agg(F.max(F.struct("size", "home")).alias("most"))
                    .select("text_key", F.col("most.home").alias("source")), "sources")
    return marked.join(maybe_broadcast(sources), "text_key", "left").withColumn("source", F.coalesce("source", "text_key"))


def long_runs(hits: DataFrame, found: DataFrame) -> DataFrame:
    """Places (``text_key``, ``place``) of the passages of over ``LONG_WORDS`` words that recur in two sources."""
    pairs = found.where("count = 2").select("template", "one", "other")
    lines = hits.join(maybe_broadcast(pairs), "template").select("text_key", "one", "other", "place", "words").distinct()
    shared = Window.partitionBy("text_key", "one", "other")
    begins = F.coalesce(F.col("place") - F.lag("place").over(shared.orderBy("place")) > RUN_STEP, F.lit(True))
    return (lines.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(shared.orderBy("place")))
            .groupBy("text_key", "one", "other", "run").agg(F.sum("words").alias("words"), F.collect_list("place").alias("places"))
            .where(F.col("words") > LONG_WORDS).select("text_key", F.explode("places").alias("place")))


def notices(recurring: DataFrame) -> DataFrame:
    """Places (``text_key``, ``place``) to drop: runs of recurring lines with a ``long`` one among them, and lines that are a ``notice``.

    Short lines such as "else:" or "References" recur in the midst of texts that have nothing else in common.
    """
    places = recurring.groupBy("text_key", "place").agg(F.max("long").alias("long"), F.max("notice").alias("notice"))
    text = Window.partitionBy("text_key").orderBy("place")
    begins = F.coalesce(F.col("place") - F.lag("place").over(text) > 1, F.lit(True))
    return (places.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(text))
            .withColumn("long", F.max("long").over(Window.partitionBy("text_key", "run"))).where("long OR notice").select("text_key", "place"))


def recurring_places(docs: DataFrame, min_texts: int) -> DataFrame:
    """The places of the lines to drop from each text (``text_key``)."""
    masked = F.regexp_replace("text", "[0-9]+", "0")
    lines = (docs.where("text IS NOT NULL")
             .select(F.xxhash64("text").alias("text_key"), masked.alias("masked"))
             .select("text_key", F.length("masked").alias("total"), F.split(F.rtrim("masked", F.lit(" \t\r\n")), "\n").alias("lines"))
             .select("text_key", "total", "lines", (F.size("lines") - 1).alias("last"))
             .select("text_key", "total", "last", F.posexplode("lines").alias("place", "line"))
             .withColumn("size", F.length("line"))
             .withColumn("edge", F.col("place").isin(0, F.col("last")) & ~F.col("line").rlike(r"^\P{L}*\p{Ll}")).drop("last"))
    lines = saved(with_templates(lines), "lines")
    loose_texts = max(min_texts, LOOSE_TEXTS)
    repeated = saved(lines.select("template", "loose", "text_key").distinct().groupBy("template", "loose").count()
                     .where(F.col("count") >= F.when(F.col("loose"), loose_texts).otherwise(2)).select("template"), "repeated")
    hits = saved(with_sources(saved(lines.join(maybe_broadcast(repeated), "template").distinct(), "hits")), "hits")
    found = saved(hits.groupBy("template", "loose", "source").agg(F.max("edge").alias("edge")).groupBy("template", "loose")
                  .agg(F.count("*").alias("count"), F.count_if("edge").alias("edges"), F.min("source").alias("one"), F.max("source").alias("other"))
                  .where(F.col("count") >= F.when(F.col("loose"), loose_texts).otherwise(2)), "found")
    recurring = hits.join(maybe_broadcast(found.select("template", "count", "edges")), "template").where(
        (F.col("count") >= min_texts) | (F.col("words") > LONG_WORDS))
    notice = F.col("edge") & (2 * F.col("edges") > F.col("count"))
    recurring = (recurring.select("text_key", "place", (F.col("words") >= MIN_TOKENS).alias("long"), notice.alias("notice"))
                 .union(long_runs(hits, found).select("text_key", "place", F.lit(True), F.lit(False))))
    return notices(recurring).groupBy("text_key").agg(F.collect_set("place").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Drop from ``text`` the lines whose template recurs in at least ``min_texts`` different texts.

    For passages of over ``LONG_WORDS`` words, in one line or several, two texts are enough.
    Exact and near copies count as one text.  Lines that recur go from every text, copies included;
    only a text that has nothing else stays as it is.
    Lines of under four words, and lines that differ in two places, must recur in ``LOOSE_TEXTS``.
    The former go only beside longer recurring lines, or where most texts begin or end with them and they
    don't start in lower case, as code does.
    Keeps all rows and columns, in which only ``text`` can change; null and empty texts stay, and an
    empty table gives an empty result.
    """
    dropped = saved_alone(lambda: recurring_places(docs, min_texts), "dropped")

    # Names that no column of the input can have.
    key, places = "_silt_text_key", "_silt_dropped"
    joined = (docs.withColumn(key, F.xxhash64("text"))
              .join(maybe_broadcast(dropped.select(F.col("text_key").alias(key), F.col("dropped").alias(places))), key, "left"))
    split = F.split("text", "\n")
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), places))
    rest = F.transform(F.array(split), lambda all_lines: F.array_join(F.transform(kept, lambda at: all_lines[at]), "\n"))[0]
    rest = F.when(F.col(places).isNotNull(), rest)
    return (joined.withColumn(places, rest)
            .withColumn("text", F.when(F.col(places).rlike(r"\S"), F.col(places)).otherwise(F.col("text")))
            .select(*[F.col(f"`{name}`") for name in docs.columns]))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table with its recurring lines dropped."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))
