"""Landed feed pages and their XML records.

A landed page is one row of ``feed_payloads``: one fetched page of one
upstream response, tagged with its run, tenant, operation and request key.
A page is *usable* when the fetch succeeded (``ok``) and its payload is
well-formed XML; identical rows count once.

A payload is parsed once, with Spark's built-in ``from_xml`` against a minimal
schema per operation. What is stored from then on are *opened* pages: typed
records, or the kind of fault, and no payload. Repeated landings are found by a
fingerprint of the whole row, so no payload is ever shuffled. Every function
here takes landed or opened pages.

Records are exploded with their 0-based position in the page.
Leaf values are declared as ``array<string>`` so that a repeated element keeps
its first occurrence (a plain ``string`` would keep the last), and a missing
element (NULL) stays distinct from a present empty one (``''``). Parsing is
a narrow, per-row expression: one page is parsed by one task and pages spread
over all tasks, so no shuffle is involved until records are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .sinks import new_job_dir, read_written, short_list, write_parquet
from .tables import TABLE_SCHEMAS, read_table

S = "array<string>"
I18N_FIELDS = (
    f"i18nlist: struct<i18n: array<struct<code: {S}, "
    f"fieldlist: struct<field: array<struct<objtype: {S}, value: {S}>>>>>>"
)

# Per operation: the list element under the document root (None when the
# record sits directly under the root), the record element, and the record's
# schema.
RECORD_LAYOUT: dict[str, tuple[str | None, str, str]] = {
    "FindAllProducts": (
        "productlist",
        "product",
        f"struct<ak: {S}, code: {S}, sheetname: {S}, "
        f"price: struct<currency: {S}, net: {S}, tax: {S}, gross: {S}>, "
        f"warning: struct<account: struct<dmgak: {S}>>, {I18N_FIELDS}>",
    ),
    "FindAllStatisticalGroup": ("statisticalgrouplist", "statisticalgroup", f"struct<code: {S}>"),
    "FindAllProductByStatGroup": (
        "productlist",
        "product",
        f"struct<ak: {S}, eventlist: struct<eventbase: array<struct<ak: {S}>>>>",
    ),
    "FindAllEvents": ("eventlist", "event", f"struct<ak: {S}, {I18N_FIELDS}>"),
    "SearchEvent": ("eventlist", "event", f"struct<ak: {S}, sortorder: {S}>"),
    "ReadImageByAK": (None, "image", f"struct<value: {S}, filename: {S}>"),
    "ReadEventDetail": (
        None,
        "event",
        f"struct<ak: {S}, code: {S}, status: {S}, location: struct<ak: {S}, code: {S}>, "
        f"startdate: {S}, enddate: {S}, firstsellableperformancedate: {S}, "
        f"i18nlist: struct<i18n: array<struct<code: {S}, name: {S}>>>, "
        f"categorylist: struct<category: {S}>, "
        f"availabilitylist: struct<availability: array<struct<date: {S}, capacity: {S}>>>, "
        f"performancelist: struct<performance: array<struct<ak: {S}, date: {S}>>>, "
        f"productlist: struct<product: array<struct<ak: {S}, "
        f"warning: struct<kind: {S}, category: {S}>>>>>",
    ),
    "FindAllCategories": (
        "categorylist",
        "category",
        f"struct<ak: {S}, code: {S}, type: {S}, name: {S}, description: {S}, "
        f"masklist: struct<mask: {S}>>",
    ),
}

PAGE_COLUMNS = ("run_id", "workstation_ak", "operation", "request_key", "page_no", "fetched_at")
PAGE_KEY = list(PAGE_COLUMNS[:-1])
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# Comments, character data, instructions and declarations: what looks like a tag in there is none.
# Character data leaves one character behind, as it is text.
NOT_TAGS = r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?(\])\]>|<\?[\s\S]*?\?>|<!DOCTYPE[^\[>]*(?:\[[\s\S]*?\]\s*)?>"


def last_landings(arrivals: DataFrame) -> DataFrame:
    """Landed pages of which each may have arrived several times: the last arrival counts."""
    last = F.max_by(F.struct("ok", "fetched_at", "payload"), F.struct("landed_at", "arrival_id"))
    return arrivals.groupBy(*PAGE_KEY).agg(last.alias("_p")).select(*PAGE_KEY, "_p.*")


def _document_schema(operation: str) -> str:
    list_tag, record_tag, record_schema = RECORD_LAYOUT[operation]
    if list_tag is None:
        return f"{record_tag} array<{record_schema}>, _corrupt_record string"
    return f"{list_tag} struct<{record_tag}: array<{record_schema}>>, _corrupt_record string"


def _records_of(doc: Column, operation: str) -> Column:
    list_tag, record_tag, _ = RECORD_LAYOUT[operation]
    arr = doc[record_tag] if list_tag is None else doc[list_tag][record_tag]
    return F.coalesce(arr, F.array())


def without_markup(payload: Column) -> Column:
    """The payload without what may hold text that looks like a tag, and without white space at the end."""
    marked = payload.contains("<!") | payload.contains("<?")
    bare = F.when(marked, F.regexp_replace(payload, NOT_TAGS, "$1")).otherwise(payload)
    return F.rtrim(bare, F.lit(" \t\r\n"))


def one_root(bare: Column, root: Column) -> Column:
    """True when nothing follows the root element, named ``root``, of a payload that the parser accepts.

    The parser stops at the end of the first element, so it does not see text or
    a second element after it. In most pages the root's closing tag occurs once,
    at the very end. Otherwise its tags are counted: the root must stay open until
    the last of them, and that must end the page.
    """
    close = F.concat(F.lit("</"), root, F.lit(">"))
    # Attribute values may hold ">".
    tag = F.concat(F.lit(r"<(/?)\Q"), root, F.lit(r"""\E(?=[\s/>])(?:[^<>"']|"[^"]*"|'[^']*')*>"""))
    tags = F.regexp_extract_all(bare, tag, F.lit(0))

    def follow(at: Column, t: Column) -> Column:
        depth = at["depth"] + F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)
        return F.struct(depth.alias("depth"), (at["closed"] + F.when(depth == 0, 1).otherwise(0)).alias("closed"))

    walked = F.aggregate(tags, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")), follow)
    counted = (walked["closed"] == 1) & bare.endswith(F.element_at(tags, -1))
    once = F.position(close, bare) == F.length(bare) - F.length(close) + 1
    return F.when(once, True).otherwise(F.coalesce(counted, F.lit(False)))


def open_pages(
    pages: DataFrame, operations: Sequence[str] = tuple(RECORD_LAYOUT), keep: Sequence[str] = ()
) -> DataFrame:
    """Landed pages with their payload parsed: ``kind`` of fault, and the records of each operation.

    ``kind`` is null for a usable page, ``failed`` when ``ok`` is false, ``empty``
    when the payload is NULL with ``ok`` true, else ``malformed``. Each operation
    has a column of its name, filled in its own usable pages. ``keep`` names
    further columns to keep. Opened pages are returned as they are.
    """
    if "payload" not in pages.columns:
        return pages
    of = F.col("operation")
    docs = {op: F.when(of == op, F.from_xml("payload", _document_schema(op), XML_OPTIONS)) for op in operations}
    other = F.when(~of.isin(*operations), F.from_xml("payload", "_probe string, _corrupt_record string", XML_OPTIONS))
    row = [F.col(c) for c in (*PAGE_COLUMNS, "ok", "payload")]
    # One step for each value that later ones use several times, so that none is computed twice.
    bare = pages.withColumn("_bare", without_markup(F.col("payload")))
    parsed = bare.withColumn("_root", F.regexp_extract("_bare", r"^[^<]*<([^\s/>]+)", 1)).select(
        *PAGE_COLUMNS,
        *keep,
        "ok",
        F.col("payload").isNull().alias("_empty"),
        one_root(F.col("_bare"), F.col("_root")).alias("_whole"),
        # Two independent hashes of the whole row: equal for repeated landings only.
        F.xxhash64(*row).alias("page_id"),
        F.xxhash64(F.lit(1), *row).alias("page_id2"),
        *[doc.alias(f"_{op}") for op, doc in docs.items()],
        other.alias("_other"),
    )
    corrupt = F.coalesce(*[F.col(f"_{op}")["_corrupt_record"] for op in (*operations, "other")])
    kind = (
        F.when(~F.col("ok"), "failed").when(F.col("_empty"), "empty")
        .when(corrupt.isNotNull() | ~F.col("_whole"), "malformed")
    )
    return parsed.withColumn("kind", kind).select(
        *PAGE_COLUMNS, *keep, "page_id", "page_id2", "kind",
        *[F.when((of == op) & F.col("kind").isNull(), _records_of(F.col(f"_{op}"), op)).alias(op) for op in operations],
    )


def store_pages(
    pages: DataFrame, path: str, operations: Sequence[str] = tuple(RECORD_LAYOUT), partition_by: Sequence[str] = ()
) -> DataFrame:
    """Open landed pages, write them to ``path`` and return them, each repeated landing once.

    This is the only place where a job parses its pages. XML packs well, so a few
    small files may hold pages for many tasks: these are dealt out first.
    """
    spark = pages.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < tasks:
        pages = pages.repartition(tasks)
    opened = open_pages(pages, operations).withColumn("landing", F.monotonically_increasing_id())
    return each_once(write_parquet(opened, path, partition_by=partition_by, mode="overwrite"))


def read_stored(spark: SparkSession, path: str, operations: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Pages that :func:`store_pages` wrote to ``path``, with the copies of repeated landings."""
    none = open_pages(spark.createDataFrame([], TABLE_SCHEMAS["feed_payloads"]), operations)
    return read_written(spark, path, none.withColumn("landing", F.lit(0).cast("bigint")).schema, partition_by)


def each_once(stored: DataFrame) -> DataFrame:
    """Stored pages without the later copies of a row that landed several times."""
    page = ["page_id", "page_id2"]
    copies = Window.partitionBy(*page).orderBy("landing")
    later = stored.select("landing", *page).withColumn("n", F.row_number().over(copies)).where("n > 1").drop("n")
    later = write_parquet(later, f"{new_job_dir(stored.sparkSession, 'pages')}/repeated")
    return stored.join(short_list(later), ["landing", *page], "left_anti")


def last_opened(arrived: DataFrame) -> DataFrame:
    """Opened pages with ``arrival_id`` and ``landed_at``, without those that landed again later.

    Only the columns that decide are shuffled. Few pages land again, so the list
    of those to leave out is short.
    """
    latest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("landed_at"), F.desc("arrival_id"))
    landings = arrived.select(*PAGE_KEY, "landed_at", "arrival_id").distinct()
    replaced = landings.withColumn("place", F.row_number().over(latest)).where("place > 1").select("arrival_id")
    return arrived.join(short_list(replaced), "arrival_id", "left_anti")


def landed_pages(spark: SparkSession, base_dir: str, operations: Sequence[str] | None = None) -> DataFrame:
    """Distinct landed pages, opened and stored; optionally of some operations only (pushed into the scan)."""
    pages = read_table(spark, base_dir, "feed_payloads")
    if operations:
        pages = pages.where(F.col("operation").isin(*operations))
    return store_pages(pages, f"{new_job_dir(spark, 'pages')}/opened", operations or tuple(RECORD_LAYOUT))


def parsed_pages(pages: DataFrame, operation: str) -> DataFrame:
    """Usable pages of ``operation`` with their ``records``."""
    own = open_pages(pages.where(F.col("operation") == operation), [operation])
    return own.where(F.col("kind").isNull()).select(*PAGE_COLUMNS, F.col(operation).alias("records"))


def page_records(pages: DataFrame, operation: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of the usable pages of ``operation``: page columns, ``pos``, ``rec``.

    ``keep`` names further columns of opened pages to keep.
    """
    own = open_pages(pages.where(F.col("operation") == operation), [operation])
    return own.select(*PAGE_COLUMNS, *keep, F.posexplode(operation).alias("pos", "rec"))


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Distinct page keys that failed, are empty or are malformed, with the kind.

    A page key landed more than once may have copies of different kinds; the
    first of failed, empty, malformed is reported.
    """
    rank = F.when(F.col("kind") == "failed", 0).when(F.col("kind") == "empty", 1).otherwise(2)
    return (
        open_pages(pages).where(F.col("kind").isNotNull()).groupBy(*PAGE_KEY).agg(F.min_by("kind", rank).alias("kind"))
    )
