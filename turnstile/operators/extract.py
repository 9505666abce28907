"""Typed staging rows from landed feed pages.

Every extractor starts from landed pages (see :mod:`turnstile.sources.feeds`)
and works on exploded records with built-in expressions only. Text values are
trimmed with inner white-space runs collapsed; a missing element is NULL and a
present empty one is ``''``. Validation never drops a record silently: the
record extractors return the rejected records with their reasons beside the
good ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbering import prefix_sums
from ..functions.text import (
    clean_text,
    decode_hex,
    first_text,
    non_empty,
    to_day,
    to_decimal,
    to_wallclock_ts,
    to_whole_number,
)
from ..settings import (
    CATALOG_TENANTS,
    IMAGE_LANGUAGES,
    LOCALE_EN,
    LOCALE_FR,
    OBJTYPE_EVENT_PHOTO,
    OBJTYPE_EVENT_TITLE,
    OBJTYPE_PRODUCT_DETAILS,
    OBJTYPE_PRODUCT_NAME,
)
from ..sources.feeds import page_records, parsed_pages
from ..sources.sinks import short_list

RECORD_KEY = ("run_id", "workstation_ak", "page_no", "pos")


def _rec() -> Column:
    return F.col("rec")


def tenant_position(tenants: Sequence[str], column: str = "workstation_ak") -> Column:
    """0-based place of the tenant in ``tenants``; -1 when not listed."""
    return (F.array_position(F.array(*[F.lit(t) for t in tenants]), F.col(column)) - 1).cast("int")


def localized(i18n: Column, locale: str, objtype: str) -> Column:
    """Value of the first field of ``objtype`` in the first i18n block of ``locale``."""
    block = F.get(F.filter(F.coalesce(i18n, F.array()), lambda b: first_text(b["code"]) == locale), 0)
    field = F.get(
        F.filter(F.coalesce(block["fieldlist"]["field"], F.array()), lambda f: first_text(f["objtype"]) == objtype),
        0,
    )
    return first_text(field["value"])


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names whose condition holds, in order; an empty array when none does."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


# ---------------------------------------------------------------- products

PRODUCT_ATTRIBUTES = (
    "code", "sheetname", "currency", "net", "tax", "gross",
    "name_en", "name_fr", "desc_en", "desc_fr", "account_dmg_ak",
)


def classify_products(pages: DataFrame) -> DataFrame:
    """Every product record with its typed columns and rejection ``reasons``.

    Required: ak, code, sheetname and the price's currency, net, tax and gross;
    net, tax and gross must parse as decimals. Names, descriptions and the
    account category default to ``''``.
    """
    recs = page_records(pages, "FindAllProducts")
    price = _rec()["price"]
    raw = {
        "ak": first_text(_rec()["ak"]),
        "code": first_text(_rec()["code"]),
        "sheetname": first_text(_rec()["sheetname"]),
        "currency": first_text(price["currency"]),
        "net": first_text(price["net"]),
        "tax": first_text(price["tax"]),
        "gross": first_text(price["gross"]),
    }
    i18n = _rec()["i18nlist"]["i18n"]
    typed = recs.select(
        *RECORD_KEY,
        "fetched_at",
        *[v.alias(f"_{k}") for k, v in raw.items()],
        F.coalesce(localized(i18n, LOCALE_EN, OBJTYPE_PRODUCT_NAME), F.lit("")).alias("name_en"),
        F.coalesce(localized(i18n, LOCALE_FR, OBJTYPE_PRODUCT_NAME), F.lit("")).alias("name_fr"),
        F.coalesce(localized(i18n, LOCALE_EN, OBJTYPE_PRODUCT_DETAILS), F.lit("")).alias("desc_en"),
        F.coalesce(localized(i18n, LOCALE_FR, OBJTYPE_PRODUCT_DETAILS), F.lit("")).alias("desc_fr"),
        F.coalesce(first_text(_rec()["warning"]["account"]["dmgak"]), F.lit("")).alias("account_dmg_ak"),
    )
    amounts = ("net", "tax", "gross")
    typed = typed.select("*", *[to_decimal(f"_{a}").alias(a) for a in amounts])
    reasons = F.concat(
        _reasons([(k, F.col(f"_{k}").isNull()) for k in raw]),
        _reasons([(f"{a}:invalid", F.col(f"_{a}").isNotNull() & F.col(a).isNull()) for a in amounts]),
    )
    return typed.select(
        *RECORD_KEY,
        "fetched_at",
        F.col("_ak").alias("product_ak"),
        F.col("_code").alias("code"),
        F.col("_sheetname").alias("sheetname"),
        F.col("_currency").alias("currency"),
        "net", "tax", "gross", "name_en", "name_fr", "desc_en", "desc_fr", "account_dmg_ak",
        reasons.alias("reasons"),
    )


PRODUCT_COLUMNS = (*RECORD_KEY, "product_ak", *PRODUCT_ATTRIBUTES)


def accepted(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    return classified.where(F.size("reasons") == 0).select(*columns)


def rejected(classified: DataFrame, key_column: str) -> DataFrame:
    return classified.where(F.size("reasons") > 0).select(*RECORD_KEY, key_column, "reasons")


def extract_products(pages: DataFrame) -> DataFrame:
    return accepted(classify_products(pages), PRODUCT_COLUMNS)


def product_rejects(pages: DataFrame) -> DataFrame:
    return rejected(classify_products(pages), "product_ak")


def localize_attributes(pages: DataFrame) -> DataFrame:
    """The attribute bag of each product record as four wide columns, first match winning."""
    recs = page_records(pages, "FindAllProducts").where(non_empty(first_text(_rec()["ak"])))
    i18n = _rec()["i18nlist"]["i18n"]
    return recs.select(
        *RECORD_KEY,
        first_text(_rec()["ak"]).alias("product_ak"),
        localized(i18n, LOCALE_EN, OBJTYPE_PRODUCT_NAME).alias("en_536"),
        localized(i18n, LOCALE_EN, OBJTYPE_PRODUCT_DETAILS).alias("en_537"),
        localized(i18n, LOCALE_FR, OBJTYPE_PRODUCT_NAME).alias("fr_536"),
        localized(i18n, LOCALE_FR, OBJTYPE_PRODUCT_DETAILS).alias("fr_537"),
    )


def dedupe_ordered(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep per key the row with the largest ``order``, as a repeated upsert would.

    An aggregate with ``max_by`` rather than a window: it combines partially
    on the map side, so a key repeated many times does not pile up in a task.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*key).agg(*aggs)
    return out.select(*key, *[F.col("_best")[v].alias(v) for v in values], *([count_as] if count_as else []))


def dedupe_ordered_products(products: DataFrame) -> DataFrame:
    """One product record per (run, tenant, product), the last in page order, with its count."""
    return dedupe_ordered(
        products,
        ["run_id", "workstation_ak", "product_ak"],
        ["page_no", "pos"],
        ["code", "net", "gross"],
        count_as="occurrences",
    )


def price_changes(deduped: DataFrame) -> DataFrame:
    """Net or gross changes of a product between a tenant's consecutive runs that staged it."""
    w = Window.partitionBy("workstation_ak", "product_ak").orderBy("run_id")
    prev = deduped.select(
        "workstation_ak", "product_ak", "run_id", "net", "gross",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("net").over(w).alias("old_net"),
        F.lag("gross").over(w).alias("old_gross"),
    )
    changed = ~F.col("net").eqNullSafe(F.col("old_net")) | ~F.col("gross").eqNullSafe(F.col("old_gross"))
    return prev.where(F.col("prev_run_id").isNotNull() & changed).select(
        "workstation_ak", "product_ak", "run_id", "prev_run_id",
        "old_net", F.col("net").alias("new_net"), "old_gross", F.col("gross").alias("new_gross"),
    )


# ------------------------------------------------------------------ events

EVENT_COLUMNS = (*RECORD_KEY, "event_ak", "name_en", "name_fr", "photo_en", "photo_fr")


def classify_events(pages: DataFrame) -> DataFrame:
    """Every event-list record with titles, photo keys and rejection ``reasons``.

    An event needs its ak and, in both the en-US and fr-FR blocks, a title
    (538) and a photo key (539); the first match wins.
    """
    recs = page_records(pages, "FindAllEvents")
    i18n = _rec()["i18nlist"]["i18n"]
    typed = recs.select(
        *RECORD_KEY,
        "fetched_at",
        first_text(_rec()["ak"]).alias("event_ak"),
        localized(i18n, LOCALE_EN, OBJTYPE_EVENT_TITLE).alias("name_en"),
        localized(i18n, LOCALE_FR, OBJTYPE_EVENT_TITLE).alias("name_fr"),
        localized(i18n, LOCALE_EN, OBJTYPE_EVENT_PHOTO).alias("photo_en"),
        localized(i18n, LOCALE_FR, OBJTYPE_EVENT_PHOTO).alias("photo_fr"),
    )
    needed = {"ak": "event_ak"} | {c: c for c in ("name_en", "name_fr", "photo_en", "photo_fr")}
    reasons = _reasons([(name, F.col(c).isNull()) for name, c in needed.items()])
    return typed.withColumn("reasons", reasons)


def extract_events(pages: DataFrame) -> DataFrame:
    return accepted(classify_events(pages), EVENT_COLUMNS)


def event_rejects(pages: DataFrame) -> DataFrame:
    return rejected(classify_events(pages), "event_ak")


IMAGE_COLUMNS = ("run_id", "path", "lang", "event_ak", "workstation_ak", "content")


def decode_event_images(
    events: DataFrame, pages: DataFrame, tenants: Sequence[str] = CATALOG_TENANTS
) -> DataFrame:
    """One decoded image per (run, path) for accepted events.

    Each language's photo key is joined to the image pages of the same run and
    tenant. A value that is not even-length hex yields no image but does not
    reject the event. Where several tenants supply one path, the tenant latest
    in ``tenants`` wins. Winners are chosen by their keys; only then are bytes
    looked up, for the winners alone.
    """
    lang_keys = F.array(
        *[F.struct(F.lit(lang).alias("lang"), F.col(f"photo_{lang}").alias("photo_key")) for lang, _ in IMAGE_LANGUAGES]
    )
    wanted = events.select(
        "run_id", "workstation_ak", "event_ak", "page_no", "pos", F.explode(lang_keys).alias("k")
    ).select("run_id", "workstation_ak", "event_ak", "page_no", "pos", "k.lang", "k.photo_key")
    record = ["page_id", "page_id2", "image_pos"]
    images = page_records(pages, "ReadImageByAK", keep=record[:2]).select(
        "run_id",
        "workstation_ak",
        F.col("request_key").alias("photo_key"),
        F.col("page_no").alias("image_page_no"),
        F.col("fetched_at").alias("image_fetched_at"),
        F.col("pos").alias("image_pos"),
        *record[:2],
        decode_hex(first_text(_rec()["value"])).alias("content"),
    ).where(F.col("content").isNotNull())
    candidates = wanted.join(images.drop("content"), ["run_id", "workstation_ak", "photo_key"]).select(
        "run_id",
        F.concat_ws("/", "lang", F.concat("event_ak", F.lit(".jpg"))).alias("path"),
        "lang",
        "event_ak",
        "workstation_ak",
        tenant_position(tenants).alias("tenant_pos"),
        "page_no", "pos", "image_page_no", "image_fetched_at", *record,
    )
    winners = dedupe_ordered(
        candidates,
        ["run_id", "path"],
        ["tenant_pos", "page_no", "pos", "image_page_no", "image_fetched_at", "image_pos", "page_id", "page_id2"],
        ["lang", "event_ak", "workstation_ak", *record],
    )
    return images.select(*record, "content").join(short_list(winners), record).select(*IMAGE_COLUMNS)


# -------------------------------------------------------- day event search


def extract_day_events(pages: DataFrame) -> DataFrame:
    """One row per run, tenant, day and offered event, with its display sort.

    ``sort`` is the record's sortorder when it is a whole number; when the
    element is missing it is 9 followed by the record position in six digits;
    an empty or non-numeric sortorder gives NULL. A repeated event keeps its
    first (page_no, pos). A search without a day keeps its events, under a NULL day.
    """
    recs = page_records(pages, "SearchEvent")
    sortorder = _rec()["sortorder"]
    fallback = F.format_string("9%06d", F.col("pos")).cast("bigint")
    sort = F.when(F.coalesce(F.size(sortorder), F.lit(-1)) <= 0, fallback).otherwise(
        to_whole_number(first_text(sortorder))
    )
    rows = recs.select(
        "run_id",
        "workstation_ak",
        to_day(F.col("request_key")).alias("day"),
        first_text(_rec()["ak"]).alias("event_ak"),
        sort.alias("sort"),
        "page_no",
        "pos",
    ).where(non_empty("event_ak"))
    # Searches that lost their day can tie in page and position; the lowest sort decides.
    first = F.min(F.struct("page_no", "pos", "sort"))["sort"]
    return rows.groupBy("run_id", "workstation_ak", "day", "event_ak").agg(first.alias("sort"))


def day_event_rejects(pages: DataFrame) -> DataFrame:
    """Day-search records without an ak; they are dropped alone."""
    recs = page_records(pages, "SearchEvent")
    return recs.where(~non_empty(first_text(_rec()["ak"]))).select(
        *RECORD_KEY, F.lit(None).cast("string").alias("event_ak"), F.array(F.lit("ak")).alias("reasons")
    )


def count_rejects(rejects: dict[str, DataFrame]) -> DataFrame:
    """Quarantined records per run, tenant, kind of record (the key of ``rejects``) and reason."""
    rows = [
        df.select("run_id", "workstation_ak", F.lit(kind).alias("record_kind"), F.explode("reasons").alias("reason"))
        for kind, df in rejects.items()
    ]
    return (
        reduce(DataFrame.unionByName, rows)
        .groupBy("run_id", "workstation_ak", "record_kind", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# --------------------------------------------------------- statistical groups


def extract_group_codes(pages: DataFrame) -> DataFrame:
    """Distinct (run, tenant, code) of the statistical group lists."""
    recs = page_records(pages, "FindAllStatisticalGroup")
    return (
        recs.select("run_id", "workstation_ak", first_text(_rec()["code"]).alias("code"))
        .where(non_empty("code"))
        .distinct()
    )


def _group_product_records(pages: DataFrame, with_positions: bool = True) -> DataFrame:
    """Group member records, with their position continued across the group's pages.

    A page's offset is the number of records on the group's earlier pages
    (by page_no, then fetch time). It is computed on one small row per page
    with range-bucketed running totals, so a group with very many pages is
    still spread over many tasks, and joined back to the parsed pages.
    Without ``with_positions`` that step is skipped and ``group_pos`` is NULL.
    """
    parsed = parsed_pages(pages, "FindAllProductByStatGroup")
    if with_positions:
        # A 96-bit page id (two independent hashes of the whole page), never NULL,
        # joins each page back to its offset and breaks ties in the page order.
        page_cols = [F.col(c) for c in parsed.columns]
        parsed = parsed.withColumn("_page_id", F.xxhash64(*page_cols)).withColumn("_page_id2", F.hash(*page_cols))
        group = ["run_id", "workstation_ak", "request_key"]
        page_id = ["_page_id", "_page_id2"]
        sizes = parsed.select(*group, "page_no", "fetched_at", *page_id, F.size("records").alias("_n"))
        page_offsets = prefix_sums(sizes, ["page_no", "fetched_at", *page_id], F.col("_n"), "offset", group)
        offsets = parsed.join(page_offsets.select(*page_id, "offset"), page_id)
    else:
        offsets = parsed.withColumn("offset", F.lit(None).cast("bigint"))
    return offsets.select(
        "run_id",
        "workstation_ak",
        F.col("request_key").alias("code"),
        "offset",
        F.posexplode("records").alias("pos", "rec"),
    ).select(
        "run_id",
        "workstation_ak",
        "code",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("group_pos"),
        first_text(_rec()["ak"]).alias("product_ak"),
        _rec()["eventlist"]["eventbase"].alias("eventbase"),
    ).where(non_empty("product_ak"))


def extract_group_events(pages: DataFrame) -> DataFrame:
    """Distinct events each group reaches through its products."""
    return (
        _group_product_records(pages, with_positions=False)
        .select("run_id", "workstation_ak", "code", F.explode("eventbase").alias("e"))
        .select("run_id", "workstation_ak", "code", first_text(F.col("e")["ak"]).alias("event_ak"))
        .where(non_empty("event_ak"))
        .distinct()
    )


def group_members(pages: DataFrame) -> DataFrame:
    """Distinct products of each group, without their positions."""
    return _group_product_records(pages, with_positions=False).select(
        "run_id", "workstation_ak", "code", "product_ak"
    ).distinct()


def extract_group_products(pages: DataFrame) -> DataFrame:
    """Distinct products of each group; ``sort`` is the last position it appears at."""
    return (
        _group_product_records(pages)
        .groupBy("run_id", "workstation_ak", "code", "product_ak")
        .agg(F.max("group_pos").alias("sort"))
    )


# ------------------------------------------------------------ event detail


def event_detail_records(pages: DataFrame) -> DataFrame:
    """One detailed event record per (run, tenant, event): the largest page_no wins."""
    recs = page_records(pages, "ReadEventDetail").select(
        "run_id", "workstation_ak", first_text(_rec()["ak"]).alias("event_ak"), "page_no", "pos", "fetched_at", "rec"
    ).where(non_empty("event_ak"))
    return dedupe_ordered(
        recs, ["run_id", "workstation_ak", "event_ak"], ["page_no", "fetched_at", "pos"], ["rec"]
    )


def _name_of(i18n: Column, locale: str) -> Column:
    block = F.get(F.filter(F.coalesce(i18n, F.array()), lambda b: first_text(b["code"]) == locale), 0)
    return first_text(block["name"])


EVENT_DETAIL_COLUMNS = (
    "run_id", "workstation_ak", "event_ak", "code", "status", "location_ak", "location_code",
    "name_en", "name_fr", "start_ts", "end_ts", "first_sellable_ts",
)


def flatten_event_details(details: DataFrame) -> DataFrame:
    """The typed parent row of each detailed event record."""
    i18n = _rec()["i18nlist"]["i18n"]
    return details.select(
        "run_id",
        "workstation_ak",
        "event_ak",
        first_text(_rec()["code"]).alias("code"),
        to_whole_number(first_text(_rec()["status"])).cast("int").alias("status"),
        first_text(_rec()["location"]["ak"]).alias("location_ak"),
        first_text(_rec()["location"]["code"]).alias("location_code"),
        _name_of(i18n, LOCALE_EN).alias("name_en"),
        _name_of(i18n, LOCALE_FR).alias("name_fr"),
        to_wallclock_ts(first_text(_rec()["startdate"])).alias("start_ts"),
        to_wallclock_ts(first_text(_rec()["enddate"])).alias("end_ts"),
        to_wallclock_ts(first_text(_rec()["firstsellableperformancedate"])).alias("first_sellable_ts"),
    )


CHILD_COLUMNS = (
    "run_id", "workstation_ak", "event_ak", "kind", "child_pos", "child_ak", "day", "capacity",
    "detail_kind", "detail_ak",
)


def event_detail_children(details: DataFrame) -> DataFrame:
    """Child rows of each detailed event: categories, availability, performances, products."""
    base = ("run_id", "workstation_ak", "event_ak")
    null_s, null_d, null_i = (F.lit(None).cast(t) for t in ("string", "date", "int"))

    def kids(arr: Column, kind: str, child_ak, day, capacity, detail_kind, detail_ak) -> DataFrame:
        exploded = details.select(*base, F.posexplode(F.coalesce(arr, F.array())).alias("child_pos", "c"))
        c = F.col("c")
        return exploded.select(
            *base,
            F.lit(kind).alias("kind"),
            F.col("child_pos").cast("int").alias("child_pos"),
            child_ak(c).alias("child_ak"),
            day(c).alias("day"),
            capacity(c).alias("capacity"),
            detail_kind(c).alias("detail_kind"),
            detail_ak(c).alias("detail_ak"),
        )

    categories = kids(
        _rec()["categorylist"]["category"], "category",
        lambda c: clean_text(c), lambda c: null_d, lambda c: null_i, lambda c: null_s, lambda c: null_s,
    )
    availability = kids(
        _rec()["availabilitylist"]["availability"], "availability",
        lambda c: null_s, lambda c: to_day(first_text(c["date"])),
        lambda c: to_whole_number(first_text(c["capacity"])).cast("int"), lambda c: null_s, lambda c: null_s,
    )
    performances = kids(
        _rec()["performancelist"]["performance"], "performance",
        lambda c: first_text(c["ak"]), lambda c: to_day(first_text(c["date"])), lambda c: null_i,
        lambda c: null_s, lambda c: null_s,
    )
    products = kids(
        _rec()["productlist"]["product"], "product",
        lambda c: first_text(c["ak"]), lambda c: null_d, lambda c: null_i,
        lambda c: first_text(c["warning"]["kind"]), lambda c: first_text(c["warning"]["category"]),
    )
    return categories.unionByName(availability).unionByName(performances).unionByName(products)


# -------------------------------------------------------------- categories


def category_records(pages: DataFrame) -> DataFrame:
    """Category feed records with an ak, the last occurrence per run and ak."""
    recs = page_records(pages, "FindAllCategories").select(
        "run_id",
        "page_no",
        "pos",
        first_text(_rec()["ak"]).alias("category_ak"),
        first_text(_rec()["code"]).alias("code"),
        first_text(_rec()["type"]).alias("type"),
        first_text(_rec()["name"]).alias("name"),
        first_text(_rec()["description"]).alias("description"),
        F.transform(F.coalesce(_rec()["masklist"]["mask"], F.array()), clean_text).alias("masks"),
    ).where(non_empty("category_ak"))
    return dedupe_ordered(
        recs, ["run_id", "category_ak"], ["page_no", "pos"], ["code", "type", "name", "description", "masks"]
    )


# ------------------------------------------------------------------ union


def union_tenant_feeds(
    pages: DataFrame, operation: str, tenants: Sequence[str] = CATALOG_TENANTS
) -> DataFrame:
    """Every record of one operation's usable pages, tagged with tenant place and position."""
    recs = page_records(pages, operation)
    has_ak = "ak" in recs.schema["rec"].dataType.fieldNames()
    record_ak = first_text(_rec()["ak"]) if has_ak else F.lit(None).cast("string")
    return recs.select(
        "run_id",
        tenant_position(tenants).alias("tenant_pos"),
        "workstation_ak",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        record_ak.alias("record_ak"),
    )
