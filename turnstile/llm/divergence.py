"""How far the vocabularies of a language's sources lie apart, and by which words.

Words are long and repeat in every source, so they are not moved to be counted.
Each task counts the terms of its documents and writes them once; the counts
are then grouped by a 64-bit digest of the term, read from the digest column
alone. The terms themselves are read back twice, for few rows: the smallest
and the largest term of each digest that is frequent enough show whether two
terms share it, in which case these are counted apart by their text; and the
terms that a report names are looked up at the end.

Probabilities are whole billionths, so results don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import join_listed, materialised

TERM = re.compile(rb"[a-z\x80-\xff]+")
TERMS_HELD = 400_000  # different terms that a task counts before it writes them
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
COUNTED = "lang string, source string, term string, n bigint, docs bigint"
COUNTED_TYPE = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for a bounded number of terms at a time."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            columns = [[lang] * len(n), [source] * len(n), [t.decode() for t in n], list(n.values()), [docs[t] for t in n]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, COUNTED_TYPE, strict=True)], schema=COUNTED_TYPE
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            n, docs = counts[lang.as_py(), source.as_py()]
            terms = TERM.findall(text.as_py().lower())
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > TERMS_HELD:
            yield from flush()
    yield from flush()


def _share(count: str, total: str, vocabulary: str) -> Column:
    """A term's smoothed probability in billionths, plus one; exact for any count."""
    return F.expr(
        f"1 + cast({SCALE} as decimal(10,0)) * (cast({count} as decimal(20,0)) + 2)"
        f" div (cast({total} as decimal(20,0)) + 2 * {vocabulary})"
    )


def _gap(p: str, q: str) -> Column:
    """How much a term of probabilities ``p`` and ``q`` (billionths) sets two texts apart."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _frequent_terms(counted: DataFrame, least: int) -> DataFrame:
    """``lang``, ``digest``, ``term`` and ``split`` for all terms in at least ``least`` documents of a language.

    ``split`` is null where the digest stands for one term; where several share
    it, it is the term, and each is there if it is frequent enough by itself.
    """
    often = materialised(
        counted.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs"),
        "divergence",
    ).select(F.col("lang").alias("_lang"), F.col("digest").alias("_digest"))
    same = (F.col("lang") == F.col("_lang")) & (F.col("digest") == F.col("_digest"))
    # The count keeps Spark from taking the minimum of repeated texts, for which it would have to sort them.
    texts = join_listed(counted.select("lang", "digest", "term"), often, same, "left_semi")
    texts = texts.groupBy("lang", "digest", "term").agg(F.count(F.lit(1)).alias("times")).where("times > 0")
    ends = materialised(
        texts.groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "divergence"
    )
    alone = ends.where("term = last").select("lang", "digest", "term", F.lit(None).cast("string").alias("split"))
    shared = ends.where("term < last").select(F.col("lang").alias("_lang"), F.col("digest").alias("_digest"))
    if shared.isEmpty():
        return alone
    apart = (
        join_listed(counted, shared, same, "left_semi")
        .groupBy("lang", "digest", "term")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least)
        .select("lang", "digest", "term", F.col("term").alias("split"))
    )
    return alone.unionByName(apart)


def compare_sources(
    docs: DataFrame,
    text_col: str = "text",
    least: int = LEAST_DOCUMENTS,
    top: int = TOP_TERMS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms that set it apart.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those in
    at least ``least`` documents of a language count. Rows of ``part`` 'pair' rank
    the other sources of the language by distance (``item`` is the source); rows of
    ``part`` 'term' rank the ``top`` terms that a source uses more than its language
    does. Equal values rank by ``item``.

    Null texts, languages and sources count as empty ones. A source without terms
    is compared like any other, a language with one source has no pairs, and one
    without frequent terms has distances of 0. Repeated rows count as often as
    they occur. An empty table gives an empty result. ``digest`` is what terms are
    grouped by; a weak one costs time, never a result.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = materialised(
        texts.mapInArrow(count_terms, COUNTED).withColumn("digest", digest(F.col("term"))), "divergence"
    )
    kept = materialised(_frequent_terms(counted, least), "divergence")
    key = ["lang", "digest", "split"]
    listed = kept.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = (F.col("lang") == F.col("_lang")) & (F.col("digest") == F.col("_digest"))
    if kept.where("split is not null").isEmpty():
        uses = join_listed(counted.drop("term"), listed, same)
    else:
        uses = join_listed(counted, listed, same & F.coalesce(F.col("term") == F.col("_split"), F.lit(True)))
    uses = materialised(
        uses.groupBy("lang", "source", "digest", F.col("_split").alias("split")).agg(F.sum("n").alias("n")), "divergence"
    )

    # One row for each source and each language from here on, but for the terms' own rows.
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"))
        .withColumn("unused", F.when(F.col("vocabulary") > 0, _share("0", "total", "vocabulary")))
    )
    groups = materialised(groups, "divergence")
    shares = materialised(
        uses.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "vocabulary"))
        .select("lang", "source", "digest", "split", "n", "p", "unused"),
        "divergence",
    )
    return _distances(groups, shares).unionByName(_telling_terms(shares, groups, kept, top))


def _distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The 'pair' rows.

    Most terms of two sources with little in common occur in one of them or in
    neither. So a distance starts as if no term occurred in both: each source's
    terms, grouped by probability, against the other's unused one. Terms in both
    then correct it.
    """
    def side(df: DataFrame, mark: str) -> DataFrame:
        return df.select("lang", *[F.col(c).alias(f"{c}_{mark}") for c in df.columns if c != "lang"])

    pairs = side(groups, "a").join(side(groups.select("lang", "source", "unused"), "b"), "lang").where("source_a != source_b")
    neither = pairs.select("lang", "source_a", "source_b",
                           (F.col("vocabulary_a") * _gap("unused_a", "unused_b")).alias("value"))
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    one = side(levels, "a").join(pairs.select("lang", "source_a", "source_b", "unused_a", "unused_b"), ["lang", "source_a"])
    apart = F.col("terms_a") * (_gap("p_a", "unused_b") - _gap("unused_a", "unused_b"))
    one = materialised(one.groupBy("lang", "source_a", "source_b").agg(F.sum(apart).alias("value")), "divergence")
    term = ["lang", "digest", F.coalesce("split", F.lit("")).alias("split"), "source", "p", "unused"]
    left, right = shares.select(*term), shares.select(*term)
    both = (
        left.select("lang", "digest", "split", *[F.col(c).alias(f"{c}_a") for c in ("source", "p", "unused")])
        .join(right.select("lang", "digest", "split", *[F.col(c).alias(f"{c}_b") for c in ("source", "p", "unused")]),
              ["lang", "digest", "split"])
        .where("source_a < source_b")
        .select("lang", "source_a", "source_b",
                (_gap("p_a", "p_b") - _gap("p_a", "unused_b") - _gap("unused_a", "p_b")
                 + _gap("unused_a", "unused_b")).alias("value"))
        .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    )
    both = materialised(both, "divergence")
    turned = [F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b")]
    parts = [neither, one, one.select("lang", *turned, "value"), both, both.select("lang", *turned, "value")]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    total = total.groupBy("lang", "source_a", "source_b").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    order = Window.partitionBy("lang", "source_a").orderBy(F.desc("value"), "source_b")
    return total.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"),
                        F.col("source_b").alias("item"), "value", F.row_number().over(order).alias("rank"))


def _telling_terms(shares: DataFrame, groups: DataFrame, kept: DataFrame, top: int) -> DataFrame:
    """The 'term' rows. Terms are ranked by digest; the text is read only for those in the running."""
    term = ["lang", "digest", F.coalesce("split", F.lit("")).alias("split")]
    everywhere = shares.groupBy(*term).agg(F.sum("n").alias("n_lang"))
    totals = groups.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum("total").alias("total"), F.max("vocabulary").alias("vocabulary")
    )
    everywhere = join_listed(everywhere, totals, F.col("lang") == F.col("_lang")).select(
        "lang", "digest", "split", _share("n_lang", "total", "vocabulary").alias("q")
    )
    more = (
        shares.select(*term, "source", "p").join(everywhere, ["lang", "digest", "split"]).where("p > q")
        .select("lang", "source", "digest", "split", _gap("p", "q").alias("value"))
    )
    # All terms that tie with the last place stay until their text decides.
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    running = materialised(more.withColumn("place", place).where(F.col("place") <= top).drop("place"), "divergence")
    named = running.join(kept.select(*term, "term"), ["lang", "digest", "split"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (
        named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )
