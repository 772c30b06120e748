"""Landed API result pages to offer rows: scan rules, run gate, cap audit, creation window.

One landed row is one API request of an ingestion run for one search key.
Requests of a key are read in ``range_start`` order up to and including the
first final page: a failed request (status 400 or more), an empty one (204
or a body without a ``resultats`` array) or a short one (under 150 offers).
Offsets of 3000 and beyond are never read.  A run may be loaded only when
every search key was requested without failure and at least one offer came
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import cut_to_second, parse_instant, utc_day

PAGE_SIZE = 150
OFFER_CAP = 3000
OVERLAP = dt.timedelta(hours=6)
FIRST_FAILED_STATUS = 400
OK_STATUSES = (200, 206)

_ENVELOPE = T.StructType([T.StructField("resultats", T.ArrayType(T.StringType()), True)])
_HEAD = T.StructType([T.StructField(n, T.StringType(), True) for n in ("id", "dateCreation", "dateActualisation")])
_CREATION = T.StructType([_HEAD["dateCreation"]])


def landed_requests(pages: DataFrame) -> DataFrame:
    """Each request once: a page that landed twice is the same request."""
    return pages.dropDuplicates(["request_id"])


def decode(pages: DataFrame) -> DataFrame:
    """Add ``offers`` (the raw JSON text of each offer) and the page's classification."""
    offers = F.from_json(F.col("body"), _ENVELOPE).getField("resultats")
    decoded = pages.withColumn("offers", offers)
    failed = F.col("status") >= FIRST_FAILED_STATUS
    ok = F.col("status").isin(*OK_STATUSES)
    count = F.coalesce(F.size("offers"), F.lit(0))
    final = failed | (F.col("status") == 204) | F.col("offers").isNull() | (count < PAGE_SIZE)
    return decoded.select(
        "*",
        failed.alias("failed"),
        ok.alias("ok"),
        F.when(ok, count).otherwise(F.lit(0)).alias("offer_count"),
        final.alias("final"),
    )


def _with_scan_flag(requests: DataFrame) -> DataFrame:
    """Mark the requests a key's page scan reads: up to its first final page, below offset 3000."""
    scan = Window.partitionBy("run_id", "departement")
    first_final = F.min(F.when(F.col("final"), F.col("range_start"))).over(scan)
    marked = requests.withColumn("__first_final", first_final)
    read = (F.col("range_start") < OFFER_CAP) & (
        F.col("__first_final").isNull() | (F.col("range_start") <= F.col("__first_final"))
    )
    return marked.withColumn("read", read).drop("__first_final")


def scanned(pages: DataFrame) -> DataFrame:
    """The requests a key's page scan reads: up to its first final page, below offset 3000."""
    return _with_scan_flag(decode(landed_requests(pages))).where(F.col("read")).drop("read")


def key_stats(pages: DataFrame) -> DataFrame:
    """Per landed (run, key): whether any request failed, and the offers its scan read."""
    return _stats_per_key(decode(pages))


def _stats_per_key(decoded: DataFrame, *more: Column) -> DataFrame:
    """Per landed (run, key) of decoded pages: failure, offers read and ``more`` aggregates.

    Offers and bodies are left behind before the requests are deduplicated, so only a few numbers per page are shuffled.
    """
    marked = _with_scan_flag(landed_requests(decoded.drop("body", "offers")))
    return marked.groupBy("run_id", "departement").agg(
        F.max(F.col("failed").cast("int")).alias("any_failed"),
        F.sum(F.when(F.col("read"), F.col("offer_count")).otherwise(F.lit(0))).cast("long").alias("offers"),
        *more,
    )


def offer_elements(pages: DataFrame) -> DataFrame:
    """One row per offer element of the scanned pages with status 200 or 206.

    ``offer`` is the element's raw JSON text; ``id``, ``dateCreation`` and
    ``dateActualisation`` are read from it as given.
    """
    kept = scanned(pages).where(F.col("ok"))
    elements = kept.select(
        "request_id",
        "run_id",
        F.col("departement").alias(schemas.SEARCH_KEY_COLUMN),
        "range_start",
        F.explode("offers").alias("offer"),
    )
    return elements.withColumn("__head", F.from_json("offer", _HEAD)).select(
        "*",
        F.col("__head.id").alias("id"),
        F.col("__head.dateCreation").alias("dateCreation"),
        F.col("__head.dateActualisation").alias("dateActualisation"),
    ).drop("__head")


def run_times(pages: DataFrame) -> DataFrame:
    """Per run: its start (earliest response, cut to the second)."""
    return pages.groupBy("run_id").agg(cut_to_second(F.min("fetched_at")).alias("run_time"))


def _key_list(keys: DataFrame):
    """The search keys as one sorted array (a scalar subquery over the fixed key table)."""
    return keys.agg(F.array_sort(F.collect_set("departement"))).scalar()


def key_status(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per (landed run, search key): offers read, cap reached, failure.

    Every run is expected to request every search key, so the grid is every
    run with the full key list, not only the keys that landed.
    """
    stats = key_stats(pages)
    grid = stats.select("run_id").distinct().select("run_id", F.explode(_key_list(keys)).alias("departement"))
    joined = grid.join(stats, ["run_id", "departement"], "left")
    offers_col = F.coalesce(F.col("offers"), F.lit(0)).cast("long")
    return joined.select(
        "run_id",
        "departement",
        offers_col.alias("offers"),
        (offers_col >= OFFER_CAP).alias("capped"),
        (F.col("any_failed").isNull() | (F.col("any_failed") == 1)).alias("failed"),
    )


def run_gate(
    pages: DataFrame, keys: DataFrame, max_failed_ratio: float = 0.0, allow_empty: bool = False
) -> DataFrame:
    """One row per landed run: expected and failed keys, offers read, and whether it may load.

    A key failed when the run has no request for it or a failed one, so the
    failed count is the expected count minus the keys requested cleanly; no
    run x key grid is needed.  Offers count every landed key's scan.  Only
    keys of the key table count; a landed request for an unknown key neither
    fails nor rescues a run.  ``capped_keys`` counts expected keys whose scan
    reached the offer cap.  A run without offers fails unless ``allow_empty``.
    """
    return _gate_of(key_stats(pages), keys, max_failed_ratio, allow_empty)


def _gate_of(stats: DataFrame, keys: DataFrame, max_failed_ratio: float, allow_empty: bool, **more: Column) -> DataFrame:
    """The gate from the statistics per run and key, with ``more`` aggregates per run."""
    expected = keys.select(F.count(F.lit(1))).scalar()
    listed = F.array_contains(_key_list(keys), F.col("departement"))
    per_run = stats.groupBy("run_id").agg(
        F.count_if(listed & (F.col("any_failed") == 0)).alias("clean_keys"),
        F.count_if(listed & (F.col("offers") >= OFFER_CAP)).alias("capped_keys"),
        F.sum("offers").cast("long").alias("offers"),
        *[value.alias(name) for name, value in more.items()],
    )
    failed = (expected - F.col("clean_keys")).cast("long")
    ratio = (failed / expected).cast("double")
    return per_run.select(
        "run_id",
        expected.cast("long").alias("expected_keys"),
        failed.alias("failed_keys"),
        ratio.alias("failed_ratio"),
        "offers",
        ((ratio <= F.lit(max_failed_ratio)) & ((F.col("offers") > 0) | F.lit(allow_empty))).alias("passed"),
        F.col("capped_keys").cast("long").alias("capped_keys"),
        *more,
    )


def high_water_mark(history: DataFrame) -> DataFrame:
    """One row: the newest parsed ``dateCreation`` of the history (NULL when empty)."""
    return history.agg(F.max(parse_instant("dateCreation")).alias("last_creation"))


def cursor_of(last_creation: Column) -> Column:
    """Restart point: six hours before the mark, cut to the second."""
    return cut_to_second(last_creation - F.expr("INTERVAL 6 HOURS"))


def in_window(created: Column, cursor: Column | None, run_time: Column) -> Column:
    """``cursor <= created <= run_time``; no lower bound without a cursor."""
    upper = created <= run_time
    if cursor is None:
        return upper
    return F.when(cursor.isNull(), upper).otherwise((created >= cursor) & upper)


def accepted_offers(pages: DataFrame, run_id: int, cursor: dt.datetime | None, windowed: bool = True) -> DataFrame:
    """Offer elements a run loads if its gate passes: scanned pages, inside the creation window.

    Without ``windowed`` every element counts, also undated ones and those created while the run
    was under way.  The gate itself is evaluated separately (see :func:`run_gate`) so that it
    can stop the load before anything is written.
    """
    run_pages = pages.where(F.col("run_id") == F.lit(run_id))
    elements = offer_elements(run_pages)
    created = parse_instant("dateCreation")
    if not windowed:
        return elements.withColumn(schemas.PARTITION_COLUMN, utc_day(created))
    start = run_times(run_pages).select("run_time").scalar()
    lower = None if cursor is None else F.lit(cursor.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return elements.where(in_window(created, lower, start)).withColumn(
        schemas.PARTITION_COLUMN, utc_day(created)
    )


def run_marks(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Per landed run: its gate, its start, and the newest creation among its offers up to that start.

    A history that takes the run in has that creation as its mark, unless its mark is newer already:
    offers outside the run's window are older than the mark.
    """
    decoded = decode(pages.join(F.broadcast(run_times(pages)), "run_id"))
    created = F.transform("offers", lambda offer: parse_instant(F.from_json(offer, _CREATION)["dateCreation"]))
    newest = F.array_max(F.filter(created, lambda at: at <= F.col("run_time")))
    stats = _stats_per_key(
        decoded.withColumn("newest", F.when(F.col("ok"), newest)),
        F.max(F.when(F.col("read"), F.col("newest"))).alias("newest"),
        F.max("run_time").alias("run_time"),
    )
    gate = _gate_of(stats, keys, 0.0, False, run_time=F.max("run_time"), newest=F.max("newest"))
    return gate.select("run_id", "passed", "run_time", "newest")


def windowed_offers(pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Offer elements of many runs, each inside its own window (``run_id``, ``cursor``, ``run_time``)."""
    created = parse_instant("dateCreation")
    elements = offer_elements(pages).join(F.broadcast(windows), "run_id")
    inside = elements.where(in_window(created, F.col("cursor"), F.col("run_time"))).drop("cursor", "run_time")
    return inside.withColumn(schemas.PARTITION_COLUMN, utc_day(created))


def window_report(pages: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Per run: offers returned, inside the creation window, before it, after it, undated."""
    elements = offer_elements(pages).join(run_times(pages), "run_id")
    created = parse_instant("dateCreation")
    lower = None if cursor is None else F.lit(cursor.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    dated = created.isNotNull()
    before = dated & (created < lower) if lower is not None else F.lit(False)
    inside = dated & in_window(created, lower, F.col("run_time"))
    return elements.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if(inside).alias("in_window"),
        F.count_if(before).alias("before_window"),
        F.count_if(dated & (created > F.col("run_time"))).alias("after_window"),
        F.count_if(~dated).alias("no_creation"),
    )


def delivered_fields(pages: DataFrame) -> DataFrame:
    """Per run and top-level offer field: how many offers carry the key (any value, NULL included)."""
    requests = decode(landed_requests(pages)).where(F.col("ok"))
    offers = requests.select("run_id", F.explode("offers").alias("offer"))
    return (
        offers.select("run_id", F.explode(F.json_object_keys("offer")).alias("field"))
        .groupBy("run_id", "field")
        .agg(F.count(F.lit(1)).alias("offers"))
    )


def parse_offers(elements: DataFrame, schema: T.StructType = schemas.OFFER_SCHEMA) -> DataFrame:
    """Decode each element's JSON with ``schema``; page columns are kept beside the offer fields."""
    decoded = elements.withColumn("__offer", F.from_json("offer", schema))
    offer_fields = [F.col(f"__offer.{f.name}").alias(f.name) for f in schema.fields]
    page_columns = [c for c in elements.columns if c not in {f.name for f in schema.fields} | {"offer"}]
    return decoded.select(*page_columns, *offer_fields)


def _typed_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    """Paths of the declared fields that a JSON value of another type cannot fill (text takes any)."""
    paths = []
    for field in schema.fields:
        if not isinstance(field.dataType, T.StringType):
            paths.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            paths += _typed_fields(field.dataType, f"{prefix}{field.name}.")
    return paths


TYPED_FIELDS = _typed_fields(schemas.OFFER_SCHEMA)


def _left_over(values: Column, parsed: Column, schema: T.StructType) -> Column:
    """Entries of ``values`` (name to VARIANT) that ``parsed`` lacks: undeclared fields and unreadable values."""
    undeclared = F.map_filter(values, lambda name, _: ~name.isin(*schema.names))
    rest = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        value, read = values[f.name], parsed[f.name].isNotNull()
        entry = F.when(~read & value.isNotNull() & ~F.is_variant_null(value), F.struct(F.lit(f.name), value))
        if isinstance(f.dataType, T.StructType):
            inner = _left_over(F.try_variant_get(value, "$", "map<string,variant>"), parsed[f.name], f.dataType)
            entry = F.when(read & (F.size(inner) > 0), F.struct(F.lit(f.name), F.to_variant_object(inner))).otherwise(entry)
        rest.append(entry)
    return F.map_concat(undeclared, F.map_from_entries(F.array_compact(F.array(*rest)))) if rest else undeclared


def decode_offers(elements: DataFrame) -> DataFrame:
    """Decode each element's JSON: declared fields with their types, all others in ``other_fields``.

    ``other_fields`` is one VARIANT object per offer (NULL if nothing is left over), so a field may
    be of any type in any offer, differ from another one in case only, and still be stored and read
    back (see :func:`other_field`).  It also holds the new fields inside declared structs, and
    declared fields whose value has another type than declared.
    """
    schema = schemas.OFFER_SCHEMA
    decoded = elements.select(
        "*", F.from_json("offer", schema).alias("__offer"), F.from_json("offer", "map<string,variant>").alias("__values")
    )
    decoded = decoded.withColumn("__rest", _left_over(F.col("__values"), F.col("__offer"), schema))
    decoded = decoded.withColumn(schemas.OTHER_FIELDS, F.when(F.size("__rest") > 0, F.to_variant_object("__rest")))
    names = {f.name for f in schema.fields}
    page_columns = [c for c in elements.columns if c not in names | {"offer"}]
    return decoded.select(*page_columns, *[F.col(f"__offer.{name}").alias(name) for name in schema.names], schemas.OTHER_FIELDS)


def other_field(name: str, dtype: str) -> Column:
    """An undeclared offer field of the history as ``dtype``; NULL where it is absent or of another type."""
    return F.try_variant_get(F.col(schemas.OTHER_FIELDS), f"$['{name}']", dtype)


def type_counts() -> list[Column]:
    """Aggregates over decoded offers: per typed declared field, values read and values of another type."""
    counts = []
    for k, path in enumerate(TYPED_FIELDS):
        in_other = "$" + "".join(f"['{part}']" for part in path.split("."))
        parent = path.rpartition(".")[0]
        other = F.try_variant_get(F.col(schemas.OTHER_FIELDS), in_other, "variant")
        unread = F.col(path).isNull() & other.isNotNull() & (F.col(parent).isNotNull() if parent else F.lit(True))
        counts += [F.count(F.col(path)).alias(f"read_{k}"), F.count_if(unread).alias(f"unread_{k}")]
    return counts


def changed_types(counts: dict[str, int]) -> list[str]:
    """Declared fields that no offer delivers with their type, though some deliver a value."""
    return [path for k, path in enumerate(TYPED_FIELDS) if counts[f"unread_{k}"] and not counts[f"read_{k}"]]
