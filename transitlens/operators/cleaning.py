"""Cleaning of the raw stop feed into the stop/route model.

One projection parses every feed row (IDs, names, coordinates, route tokens) with native expressions.
The model tables are then derived from it: stops keep the first row of each ID (a min_by aggregate that
combines map-side, so a heavily repeated ID costs one row per partition before the shuffle), the bridge
merges valid routes over every row of an ID, and the issue log emits one row per broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.config import DEFAULT, FeedConfig
from transitlens.functions import (
    in_box, invalid_routes, is_blank, null_cell, parse_stop_id, repair_coordinate, split_route_tokens, trim_ws,
    valid_routes,
)
from transitlens.operators.numbering import DEFAULT_BUCKET_WIDTH, sequential_ids, width_bucket
from transitlens.sources.tables import spread


def parse_feed(feed: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Parse every feed row once: null cells, trimmed text, stop ID, repaired coordinates and route tokens.

    Columns: source_row_number, raw_id, raw_name, raw_lat, raw_lon, raw_routes (null-cell rule applied,
    untrimmed), name (trimmed), stop_id, latitude, longitude, has_valid_coordinate, valid_routes,
    invalid_routes, and the blank flags id_blank, name_blank, lat_blank, lon_blank, routes_blank.
    """
    feed = spread(feed, "source_row_number")
    raw = feed.select(
        F.col("source_row_number"),
        null_cell(F.col("durak_id"), cfg.na_tokens).alias("raw_id"),
        null_cell(F.col("durak_adi"), cfg.na_tokens).alias("raw_name"),
        null_cell(F.col("enlem"), cfg.na_tokens).alias("raw_lat"),
        null_cell(F.col("boylam"), cfg.na_tokens).alias("raw_lon"),
        null_cell(F.col("duraktan_gecen_hatlar"), cfg.na_tokens).alias("raw_routes"),
    )
    lat = in_box(repair_coordinate(trim_ws(F.col("raw_lat")), cfg.integer_digits), cfg.lat_min, cfg.lat_max)
    lon = in_box(repair_coordinate(trim_ws(F.col("raw_lon")), cfg.integer_digits), cfg.lon_min, cfg.lon_max)
    tokens = split_route_tokens(trim_ws(F.col("raw_routes")), cfg.route_separator)
    parsed = raw.select(
        "*",
        trim_ws(F.col("raw_name")).alias("name"),
        parse_stop_id(trim_ws(F.col("raw_id"))).alias("stop_id"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        tokens.alias("_tokens"),
        is_blank(F.col("raw_id")).alias("id_blank"),
        is_blank(F.col("raw_name")).alias("name_blank"),
        is_blank(F.col("raw_lat")).alias("lat_blank"),
        is_blank(F.col("raw_lon")).alias("lon_blank"),
        is_blank(F.col("raw_routes")).alias("routes_blank"),
    )
    return parsed.select(
        "source_row_number", "raw_id", "raw_name", "raw_lat", "raw_lon", "raw_routes", "name", "stop_id",
        "latitude", "longitude",
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias("has_valid_coordinate"),
        valid_routes(F.col("_tokens")).alias("valid_routes"),
        invalid_routes(F.col("_tokens")).alias("invalid_routes"),
        "id_blank", "name_blank", "lat_blank", "lon_blank", "routes_blank",
    )


def parsed_stop_ids(parsed: DataFrame) -> DataFrame:
    """source_row_number, raw_id and stop_id of every feed row."""
    return parsed.select("source_row_number", "raw_id", "stop_id")


def repaired_coordinates(parsed: DataFrame) -> DataFrame:
    """source_row_number, latitude, longitude and has_valid_coordinate of every feed row."""
    return parsed.select("source_row_number", "latitude", "longitude", "has_valid_coordinate")


def parsed_route_lists(parsed: DataFrame) -> DataFrame:
    """source_row_number, valid_routes and invalid_routes of every feed row."""
    return parsed.select("source_row_number", "valid_routes", "invalid_routes")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows without a usable stop ID, with their raw cells and the reason; the name is trimmed, not filled."""
    return parsed.where(F.col("stop_id").isNull()).select(
        "source_row_number",
        F.col("raw_id").alias("DURAK_ID"),
        F.col("name").alias("DURAK_ADI"),
        F.col("raw_lat").alias("ENLEM"),
        F.col("raw_lon").alias("BOYLAM"),
        F.col("raw_routes").alias("DURAKTAN_GECEN_HATLAR"),
        _rejection_reason().alias("rejection_reason"),
    )


def _rejection_reason() -> Column:
    return F.when(F.col("id_blank"), F.lit(C.REASON_MISSING_ID)).otherwise(F.lit(C.REASON_BAD_ID))


def clean_stops(parsed: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """One row per stop ID, attributes from its first feed row, name filled."""
    first = F.min_by(
        F.struct("name", "latitude", "longitude", "has_valid_coordinate"), F.col("source_row_number")
    )
    return (
        parsed.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(first.alias("r"))
        .select(
            "stop_id",
            F.coalesce(F.nullif(F.col("r.name"), F.lit("")), F.lit(cfg.fill_name)).alias("stop_name"),
            F.col("r.latitude").alias("latitude"),
            F.col("r.longitude").alias("longitude"),
            F.col("r.has_valid_coordinate").alias("has_valid_coordinate"),
        )
    )


def repeated_stop_records(parsed: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """(stop_id, records, kept_row_number, distinct_names, distinct_locations, distinct_route_sets) of repeated IDs.

    Names are filled as in `clean_stops`, a missing coordinate is a value of its own, and route sets have no order.
    Each kind of value is reduced to its distinct ones per ID before they are counted, so an ID that fills much of
    the feed stays spread over all tasks until little of it is left.
    """
    filled = F.coalesce(F.nullif(F.col("name"), F.lit("")), F.lit(cfg.fill_name))
    rows = parsed.where(F.col("stop_id").isNotNull())
    kinds = {"distinct_names": F.struct(filled), "distinct_locations": F.struct("latitude", "longitude"),
             "distinct_route_sets": F.struct(F.array_sort("valid_routes"))}
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.to_json(value, {"ignoreNullFields": "false"}).alias("value"))
                       for kind, value in kinds.items()])
    distinct = rows.select("stop_id", "source_row_number", F.explode(values).alias("v")).groupBy("stop_id", "v.kind", "v.value").agg(
        F.count(F.lit(1)).alias("records"), F.min("source_row_number").alias("kept_row_number"))
    return distinct.groupBy("stop_id").agg(
        F.sum(F.when(F.col("kind") == "distinct_names", F.col("records"))).alias("records"), F.min("kept_row_number").alias("kept_row_number"),
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]).where(F.col("records") > 1)


def stop_routes(parsed: DataFrame) -> DataFrame:
    """Distinct (stop_id, route_number) over all rows of each ID; duplicates collapse map-side."""
    return (
        parsed.where(F.col("stop_id").isNotNull() & (F.size("valid_routes") > 0))
        .select("stop_id", F.explode("valid_routes").alias("route_number"))
        .distinct()
    )


def routes(bridge: DataFrame) -> DataFrame:
    """The route dimension: distinct route numbers of the bridge, compared as exact text."""
    return bridge.select("route_number").distinct()


def _issue(issue_type: str, field: str, raw: Column, description: Column | str) -> Column:
    desc = description if isinstance(description, Column) else F.lit(description)
    return F.struct(
        F.lit(issue_type).alias("issue_type"),
        F.lit(field).alias("field_name"),
        raw.cast("string").alias("raw_value"),
        desc.alias("description"),
    )


def _rules(cond_issues: list[tuple[Column, Column]]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, issue) for cond, issue in cond_issues]), lambda x: x.isNotNull()
    )


def issue_candidates(parsed: DataFrame) -> DataFrame:
    """Unnumbered issues: one row per broken rule, with its group, rule position and source row.

    Every rule of a row is evaluated in a single projection; only rows that break a rule survive the
    explode, so the log costs one pass over the feed.
    """
    g1 = _rules([(F.col("stop_id").isNull(), _issue(C.ISSUE_BAD_ID, "DURAK_ID", F.col("raw_id"), _rejection_reason()))])
    g2 = _rules([(F.col("name_blank"), _issue(C.ISSUE_MISSING_NAME, "DURAK_ADI", F.col("name"), C.DESC_MISSING_NAME))])
    g3 = _rules([
        (F.col("lat_blank"), _issue(C.ISSUE_MISSING_LAT, "ENLEM", F.col("raw_lat"), C.DESC_MISSING_LAT)),
        (F.col("lon_blank"), _issue(C.ISSUE_MISSING_LON, "BOYLAM", F.col("raw_lon"), C.DESC_MISSING_LON)),
        (~F.col("lat_blank") & F.col("latitude").isNull(),
         _issue(C.ISSUE_BAD_COORDINATE, "ENLEM", F.col("raw_lat"), C.DESC_BAD_LAT)),
        (~F.col("lon_blank") & F.col("longitude").isNull(),
         _issue(C.ISSUE_BAD_COORDINATE, "BOYLAM", F.col("raw_lon"), C.DESC_BAD_LON)),
    ])
    missing_routes = _rules([
        (F.col("routes_blank"),
         _issue(C.ISSUE_MISSING_ROUTES, "DURAKTAN_GECEN_HATLAR", F.col("raw_routes"), C.DESC_MISSING_ROUTES)),
    ])
    bad_tokens = F.transform(
        F.col("invalid_routes"),
        lambda t: _issue(C.ISSUE_BAD_ROUTE, "DURAKTAN_GECEN_HATLAR", t, C.DESC_BAD_ROUTE),
    )
    g4 = F.concat(missing_routes, bad_tokens)
    groups = F.array(
        *[F.struct(F.lit(i).alias("grp"), g.alias("issues")) for i, g in enumerate([g1, g2, g3, g4], start=1)]
    )
    return (
        parsed.select("source_row_number", "stop_id", F.explode(groups).alias("g"))
        .where(F.size("g.issues") > 0)
        .select("source_row_number", "stop_id", F.col("g.grp").alias("grp"), F.posexplode("g.issues").alias("rule", "i"))
        .select("source_row_number", "stop_id", "grp", "rule", "i.*")
    )


def data_quality_issues(parsed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The issue log numbered 1..n by group, source row, then rule and token order.

    Numbering runs in buckets of `bucket_width` consecutive record numbers within a group.
    """
    numbered = sequential_ids(
        issue_candidates(parsed), [F.col("grp"), F.col("source_row_number"), F.col("rule")],
        [F.col("grp"), width_bucket(F.col("source_row_number"), bucket_width)], "id",
    )
    return numbered.select(
        "id", "issue_type", "stop_id", "field_name", "raw_value", "description", "source_row_number"
    )


def count_feed_records(feed: DataFrame) -> DataFrame:
    """Feed records with at least one cell that is non-empty after trim; NA tokens count as content."""
    cells = [F.col(c) for c in ("durak_id", "durak_adi", "enlem", "boylam", "duraktan_gecen_hatlar")]
    non_blank = F.greatest(*[(~is_blank(c)).cast("int") for c in cells]) == 1
    return feed.agg(F.count_if(non_blank).cast("long").alias("raw_record_count"))
