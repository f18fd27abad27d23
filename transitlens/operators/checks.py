"""Integrity checks over the model and its reports. Each returns (check_name, violations, severity) rows.

A check is a Spark query, so it scales with the tables; the caller decides whether a violation should stop
a job (see `raise_on_errors`). Counting runs in one aggregate per table wherever possible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.config import DEFAULT, FeedConfig
from transitlens.functions import trim_ws
from transitlens.operators.scalars import side_by_side

ERROR = "error"
WARNING = "warning"


def _rows(df: DataFrame, checks: list[tuple[str, Column, str]]) -> DataFrame:
    """Evaluate several counting expressions in one aggregate and return one check row per expression."""
    agg = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr, _) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("violations"),
                 F.lit(sev).alias("severity"))
        for i, (name, _, sev) in enumerate(checks)
    ]))
    return agg.select(stacked.alias("r")).select("r.*")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def check_table_contract(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared columns missing plus undeclared columns present, plus 1 when a core table is empty."""
    frames = []
    for name, schema in schemas.MODEL_TABLES.items():
        df = tables[name]
        declared = {f.name for f in schema.fields}
        present = set(df.columns)
        drift = len(declared - present) + len(present - declared)
        if name in ("stops", "routes", "stop_routes"):
            empty = df.limit(1).agg(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).alias("e"))
        else:
            empty = df.sparkSession.range(1).select(F.lit(0).alias("e"))
        frames.append(empty.select(
            F.lit(f"{name}_contract").alias("check_name"), (F.lit(drift) + F.col("e")).cast("long").alias("violations"),
            F.lit(ERROR).alias("severity"),
        ))
    return _union(frames)


def _repeated_values(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_keys(stops: DataFrame, bridge: DataFrame, routes: DataFrame) -> DataFrame:
    nulls = _rows(stops, [("stops_id_null", F.count_if(F.col("stop_id").isNull()), ERROR)])
    repeats = [
        _count(_repeated_values(stops.where(F.col("stop_id").isNotNull()), ["stop_id"])).select(
            F.lit("stops_id_repeated").alias("check_name"), F.col("n").cast("long").alias("violations"),
            F.lit(ERROR).alias("severity")),
        _count(_repeated_values(bridge, ["stop_id", "route_number"])).select(
            F.lit("stop_routes_pair_repeated").alias("check_name"), F.col("n").cast("long").alias("violations"),
            F.lit(ERROR).alias("severity")),
        _count(_repeated_values(routes, ["route_number"])).select(
            F.lit("routes_repeated").alias("check_name"), F.col("n").cast("long").alias("violations"),
            F.lit(ERROR).alias("severity")),
    ]
    return _union([nulls, *repeats])


def check_foreign_keys(stops: DataFrame, bridge: DataFrame, routes: DataFrame) -> DataFrame:
    def missing(name: str, key: str, table: DataFrame) -> DataFrame:
        # Links are counted per key before the join, so a route with very many stops is one row there.
        links = bridge.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(table.select(key), key, "left_anti")
        return links.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(F.lit(name).alias("check_name"), "violations", F.lit(ERROR).alias("severity"))

    return _union([missing("stop_routes_missing_stop", "stop_id", stops), missing("stop_routes_missing_route", "route_number", routes)])


def check_domains(stops: DataFrame, routes: DataFrame, bridge: DataFrame, rejected: DataFrame) -> DataFrame:
    def blank(c: Column) -> Column:
        return c.isNull() | (trim_ws(c) == F.lit(""))

    flag = _rows(stops, [("stops_flag_domain", F.count_if(
        F.col("has_valid_coordinate").isNull() | ~F.col("has_valid_coordinate").isin(0, 1)), ERROR)])
    r = routes.agg(F.count_if(blank(F.col("route_number"))).alias("a"))
    b = bridge.agg(F.count_if(blank(F.col("route_number"))).alias("b"))
    blanks = side_by_side([r, b]).select(F.lit("routes_blank").alias("check_name"),
                                   (F.col("a") + F.col("b")).cast("long").alias("violations"), F.lit(ERROR).alias("severity"))
    lineage = _rows(rejected, [("rejected_rows_lineage", F.count_if(F.col("source_row_number").isNull()), ERROR)])
    return _union([flag, blanks, lineage])


def check_coordinates(stops: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    lat_ok = F.coalesce(F.col("latitude").between(cfg.lat_min, cfg.lat_max), F.lit(False))
    lon_ok = F.coalesce(F.col("longitude").between(cfg.lon_min, cfg.lon_max), F.lit(False))
    flag = F.col("has_valid_coordinate")
    return _rows(stops, [
        ("flag_one_not_in_box", F.count_if((flag == 1) & ~(lat_ok & lon_ok)), ERROR),
        ("flag_zero_in_box", F.count_if((flag == 0) & lat_ok & lon_ok), ERROR),
        ("flag_total_mismatch", F.abs(F.count(F.lit(1)) - F.count_if(flag.isin(0, 1))), ERROR),
    ])


def check_routeless_stops(stops: DataFrame, bridge: DataFrame, issues: DataFrame) -> DataFrame:
    """Routeless stops against logged route issues; a difference is a warning (merged IDs, bad tokens, '-')."""
    from transitlens import config as C
    routeless = _count(stops.join(bridge.select("stop_id"), "stop_id", "left_anti")).select(F.col("n").alias("routeless_stops"))
    logged = issues.agg(F.count_if(F.col("issue_type").isin(C.ISSUE_MISSING_ROUTES, C.ISSUE_BAD_ROUTE)).alias("route_issues"))
    return side_by_side([routeless, logged]).select(
        F.col("routeless_stops").cast("long").alias("routeless_stops"),
        F.col("route_issues").cast("long").alias("route_issues"),
        (F.col("route_issues") - F.col("routeless_stops")).cast("long").alias("difference"),
        F.when(F.col("route_issues") == F.col("routeless_stops"), F.lit("ok")).otherwise(F.lit(WARNING)).alias("severity"),
    )


def check_row_counts(feed: DataFrame, parsed: DataFrame, stops: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every row of the feed itself must have been parsed or rejected, and no stop may lack an ID in it."""
    ids = parsed.agg(
        F.count(F.col("stop_id")).alias("parsed_rows"),
        F.count_distinct(F.col("stop_id")).alias("distinct_ids"),
    )
    s = _count(stops).select(F.col("n").alias("stop_rows"))
    r = _count(rejected).select(F.col("n").alias("rejected_rows"))
    f = _count(feed).select(F.col("n").alias("feed_rows"))
    row = side_by_side([f, ids, s, r])
    return _union([
        row.select(F.lit("feed_rows_unaccounted").alias("check_name"),
                   F.abs(F.col("feed_rows") - F.col("parsed_rows") - F.col("rejected_rows")).cast("long").alias("violations"),
                   F.lit(ERROR).alias("severity")),
        row.select(F.lit("stops_exceed_numeric_ids").alias("check_name"),
                   F.greatest(F.col("stop_rows") - F.col("distinct_ids"), F.lit(0)).cast("long").alias("violations"),
                   F.lit(ERROR).alias("severity")),
    ])


def check_edges(bridge: DataFrame, edges: DataFrame) -> DataFrame:
    """edges_vs_bridge: the graph must hold exactly one edge per bridge row."""
    e = _count(edges).select(F.col("n").alias("edges"))
    b = _count(bridge).select(F.col("n").alias("bridge"))
    return side_by_side([e, b]).select(F.lit("edges_vs_bridge").alias("check_name"),
                                 F.abs(F.col("edges") - F.col("bridge")).cast("long").alias("violations"),
                                 F.lit(ERROR).alias("severity"))


def check_network(bridge: DataFrame, edges: DataFrame, routes: DataFrame, metrics: DataFrame) -> DataFrame:
    edge_row = check_edges(bridge, edges)
    unconnected = _count(routes.join(metrics.select("route_number"), "route_number", "left_anti")).select(
        F.lit("routes_without_connections").alias("check_name"), F.col("n").cast("long").alias("violations"),
        F.lit(WARNING).alias("severity"))
    nonpositive = _rows(metrics, [("nonpositive_route_metrics", F.count_if(
        (F.col("connected_route_count") < 1) | (F.col("total_shared_stop_count") < 1)), ERROR)])
    return _union([edge_row, unconnected, nonpositive])


def set_difference_violations(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows in one frame but not the other (multiset, both ways)."""
    a = _count(left.exceptAll(right)).select(F.col("n").alias("a"))
    b = _count(right.exceptAll(left)).select(F.col("n").alias("b"))
    return side_by_side([a, b]).select(F.lit(name).alias("check_name"), (F.col("a") + F.col("b")).cast("long").alias("violations"),
                                 F.lit(ERROR).alias("severity"))


# Key columns of each report and view.
REPORT_KEYS = {
    "stop_route_counts": ["stop_id"], "route_stop_counts": ["route_number"], "transfer_stops": ["stop_id"],
    "ranked_transfer_stops": ["stop_id"], "route_pair_common_stop_counts": ["route_1", "route_2"],
    "ranked_route_pairs": ["route_1", "route_2"], "route_pairs_by_stop": ["stop_id", "route_1", "route_2"],
    "stops_without_routes_list": ["stop_id"], "invalid_coordinate_list": ["stop_id"],
    "duplicate_name_stops": ["stop_id"], "duplicate_stop_names": ["stop_name"],
    "top_10_routes": ["route_number"], "top_10_stops": ["stop_id"],
}


def _report_rules(name: str) -> list[tuple[str, Column]]:
    """(check suffix, condition of a bad row) for the row-level rules of one report."""
    rules = []
    if name in ("route_pair_common_stop_counts", "ranked_route_pairs", "route_pairs_by_stop"):
        rules.append(("pair_order", ~(F.col("route_1") < F.col("route_2"))))
    if name in ("route_pair_common_stop_counts", "ranked_route_pairs"):
        rules.append(("positive", ~(F.col("common_stop_count") > 0)))
    if name == "transfer_stops":
        rules.append(("threshold", F.col("route_count") < 2))
    if name == "ranked_transfer_stops":
        rules.append(("rank", (F.col("transfer_rank") < 1) | (F.col("route_count") < 1)))
    if name == "invalid_coordinate_list":
        rules.append(("flag", F.col("has_valid_coordinate") != 0))
    if name == "top_10_routes":
        rules.append(("route_text", F.col("route_number").contains("-")))
    return rules


def check_reports(results: dict[str, DataFrame], top_limit: int = 10) -> DataFrame:
    """Invariants of the reports and views: unique keys, ordered pairs, thresholds, view agreement, top sizes.

    Each report is read once: its key check (rows minus distinct keys) and row rules share one grouping by the key
    columns, which moves no rows if the report is already dealt out by one of them.
    """
    return _union(report_check_frames(results, top_limit))


def report_check_frames(results: dict[str, DataFrame], top_limit: int = 10) -> list[DataFrame]:
    """The checks of `check_reports` as separate frames, one per report (and one per cross-report rule)."""
    frames = []
    for name, keys in REPORT_KEYS.items():
        if name not in results:
            continue
        rules = _report_rules(name)
        per_key = results[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(bad).alias(f"_{suffix}") for suffix, bad in rules])
        checks = [(f"{name}_key_unique", F.sum(F.col("_rows") - 1), ERROR)]
        if name in ("top_10_routes", "top_10_stops"):
            checks.append((f"{name}_size", F.greatest(F.sum("_rows") - F.lit(top_limit), F.lit(0)), ERROR))
        checks += [(f"{name}_{suffix}", F.sum(f"_{suffix}"), ERROR) for suffix, _ in rules]
        frames.append(_rows(per_key, checks))
    if "stop_route_counts" in results and "stops_without_routes_list" in results:
        zeros = results["stop_route_counts"].where(F.col("route_count") == 0).select("stop_id")
        frames.append(set_difference_violations("stops_without_routes_agree", zeros,
                                                results["stops_without_routes_list"].select("stop_id")))
    if "duplicate_name_stops" in results:
        d = results["duplicate_name_stops"]
        single = d.groupBy("stop_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < 2)
        frames.append(_count(single).select(F.lit("duplicate_name_stops_repeat").alias("check_name"),
                                            F.col("n").cast("long").alias("violations"), F.lit(ERROR).alias("severity")))
    return frames


def raise_on_errors(report: DataFrame) -> None:
    """Raise when any error-severity check has violations; only the failing rows reach the driver."""
    failing = report.where((F.col("severity") == ERROR) & (F.col("violations") > 0)).collect()
    if failing:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in failing)
        raise ValueError(f"integrity checks failed: {detail}")
