"""Batch jobs over the model: cleaning, loading, report runs, graph jobs, validation and the full refresh.

Each job reads its inputs as DataFrames, checks what it is about to store, writes its outputs under an
output folder (replacing any earlier copy) and returns a small DataFrame describing what it wrote. Row
counts are observed during the writes, so no table is scanned a second time just to count it. Small
results are read back from the files just written, so callers never trigger a recomputation.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from transitlens import schemas
from transitlens.operators import areas, arrivals, checks, cleaning, graph, lookups, reports
from transitlens.operators.pairs import route_lists
from transitlens.operators.scalars import side_by_side
from transitlens.plans.model import StopModel
from transitlens.plans.parallel import run_all
from transitlens.sources import sinks
from transitlens.sources.tables import table_path, table_version

TABLE_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
REPORT_COUNTS = StructType([StructField("report_name", StringType()), StructField("row_count", LongType())])
VIEW_COUNTS = StructType([StructField("view_name", StringType()), StructField("row_count", LongType())])

COUNT_NAMES = [
    "raw_record_count", "clean_stop_count", "rejected_record_count", "unique_route_count",
    "stop_route_relation_count", "data_quality_issue_count", "valid_coordinate_count", "invalid_coordinate_count",
]

ROUTE_NETWORK_SUMMARY = StructType([
    StructField("route_count", LongType()), StructField("connection_count", LongType()),
    StructField("max_connected_route", LongType()), StructField("max_connection_degree", LongType()),
])
NETWORK_SUMMARY = StructType([StructField("metric", StringType()), StructField("value", LongType())])


def model_counts(m: StopModel) -> DataFrame:
    """The eight record counts of a run in one row: each table is aggregated once, then the rows are joined."""
    raw = cleaning.count_feed_records(m.feed)
    stops = m.stops.agg(
        F.count(F.lit(1)).alias("clean_stop_count"),
        F.count_if(F.col("has_valid_coordinate") == 1).alias("valid_coordinate_count"),
        F.count_if(F.col("has_valid_coordinate") == 0).alias("invalid_coordinate_count"),
    )
    rejected = m.rejected_rows.agg(F.count(F.lit(1)).alias("rejected_record_count"))
    routes = m.routes.agg(F.count(F.lit(1)).alias("unique_route_count"))
    bridge = m.stop_routes.agg(F.count(F.lit(1)).alias("stop_route_relation_count"))
    issues = m.data_quality_issues.agg(F.count(F.lit(1)).alias("data_quality_issue_count"))
    row = side_by_side([raw, stops, rejected, routes, bridge, issues])
    return row.select(*[F.col(n).cast("long").alias(n) for n in COUNT_NAMES])


def _counts_frame(spark: SparkSession, schema: StructType, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)


# Cleaning and loading

def _key_checks(m: StopModel) -> DataFrame:
    """Key and foreign key checks of a persisted model, evaluated once."""
    return m.memo("key_checks", lambda: evaluate_checks([
        checks.check_keys(m.stops, m.stop_routes, m.routes),
        checks.check_foreign_keys(m.stops, m.stop_routes, m.routes),
    ]))


def clean_feed(model: StopModel, out_dir: str) -> DataFrame:
    """Validate the cleaned tables, then replace stops, stop_routes, data_quality_issues and rejected_rows.

    Fails before writing when a stop ID repeats, a bridge row lacks its stop or a coordinate flag disagrees
    with its coordinates. The model's tables are persisted, so the checks and the writes share one computation.
    """
    m = model.persisted()
    checks.raise_on_errors(_key_checks(m).unionByName(evaluate_checks([checks.check_coordinates(m.stops)])))
    tables = {"stops": m.stops, "stop_routes": m.stop_routes, "data_quality_issues": m.data_quality_issues,
              "rejected_rows": m.rejected_rows}
    counts = run_all([(name, lambda n=name, df=df: sinks.write_parquet(df, table_path(out_dir, n)))
                      for name, df in tables.items()])
    return _counts_frame(m.stops.sparkSession, TABLE_COUNTS, counts)


def load_model_tables(model: StopModel, out_dir: str, cleaned: dict[str, int] | None = None) -> DataFrame:
    """Full refresh of stops, routes, stop_routes and data_quality_issues, checked before anything is replaced.

    Keys and foreign keys are checked on the built tables first; after the writes the stored row counts are
    compared with the counts observed while writing, and a difference raises. `cleaned` holds the row counts of
    tables that `clean_feed` has just stored in `out_dir` for the same model; those are not written again.
    """
    m = model.persisted()
    checks.raise_on_errors(_key_checks(m))
    spark = m.stops.sparkSession
    tables = {"stops": m.stops, "routes": m.routes, "stop_routes": m.stop_routes,
              "data_quality_issues": m.data_quality_issues}
    cleaned = cleaned or {}
    written = run_all([
        (name, lambda n=name, df=df: sinks.write_parquet(
            df.select(*[f.name for f in schemas.MODEL_TABLES[n].fields]), table_path(out_dir, n)))
        for name, df in tables.items() if name not in cleaned])
    counts = {name: written[name] if name in written else cleaned[name] for name in tables}
    stored = run_all([(name, lambda n=name: spark.read.parquet(table_path(out_dir, n)).count()) for name in tables])
    if stored != counts:
        raise ValueError(f"stored row counts {stored} differ from built counts {counts}")
    return _counts_frame(spark, TABLE_COUNTS, counts)


def stored_model(spark: SparkSession, tables_dir: str, feed_model: StopModel | None = None) -> StopModel:
    """The model over the tables stored by `load_model_tables` and `clean_feed`.

    `feed_model`, when given, supplies the feed and its parsed rows for the checks that compare with them.
    """
    def read(name: str) -> DataFrame:
        schema = schemas.MODEL_TABLES[name]
        table_version(spark, table_path(tables_dir, name))
        df = spark.read.parquet(table_path(tables_dir, name))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    m = StopModel.from_tables(read("stops"), read("stop_routes"), read("routes"), read("data_quality_issues"))
    m.rejected_rows = read("rejected_rows")
    if feed_model is not None:
        m.feed, m.parsed = feed_model.feed, feed_model.parsed
    return m


# Reports and views

NAMED_REPORTS = [
    "total_stops", "valid_coordinate_stops", "invalid_coordinate_stops", "stops_without_routes",
    "total_unique_routes", "total_stop_route_relations", "total_quality_issues", "top_10_routes", "top_10_stops",
    "duplicate_stop_names", "route_stop_counts", "single_route_stop_count", "stops_with_more_than_five_routes",
    "data_quality_summary",
]


def named_report_frames(m: StopModel) -> list[tuple[str, DataFrame]]:
    """The fourteen named summary reports, as (name, DataFrame); those shared with the views are reused."""
    s, b = m.stops, m.stop_routes
    shared = report_results(m)
    return [
        ("total_stops", reports.single_count(s, "total_stops")),
        ("valid_coordinate_stops", reports.flag_count(s, 1, "valid_coordinate_stops")),
        ("invalid_coordinate_stops", reports.flag_count(s, 0, "invalid_coordinate_stops")),
        ("stops_without_routes", reports.single_count(reports.stops_without_routes(s, b), "stops_without_routes")),
        ("total_unique_routes", reports.single_count(m.routes, "total_unique_routes")),
        ("total_stop_route_relations", reports.single_count(b, "total_stop_route_relations")),
        ("total_quality_issues", reports.single_count(m.data_quality_issues, "total_quality_issues")),
        ("top_10_routes", shared["top_10_routes"]),
        ("top_10_stops", shared["top_10_stops"]),
        ("duplicate_stop_names", shared["duplicate_stop_names"]),
        ("route_stop_counts", shared["route_stop_counts"]),
        ("single_route_stop_count", reports.single_route_stop_count(b)),
        ("stops_with_more_than_five_routes", reports.stops_with_more_than_routes(s, b, 5)),
        ("data_quality_summary", reports.data_quality_summary(m.data_quality_issues)),
    ]


def _require_names(found: list[str], expected: list[str], what: str) -> None:
    repeated = sorted({n for n in found if found.count(n) > 1})
    missing = sorted(set(expected) - set(found))
    if repeated or missing:
        raise ValueError(f"{what}: missing {missing}, repeated {repeated}")


def _write_reports(m: StopModel, frames: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write CSV reports side by side; the model remembers their row counts for `stored_report_checks`."""
    counts = run_all([(name, lambda n=name, df=df: sinks.write_csv_report(df, os.path.join(folder, n)))
                      for name, df in frames.items()])
    m.memo("written_reports", dict).update({os.path.join(folder, n): rows for n, rows in counts.items()})
    return counts


def _read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A report as `_write_reports` stored it, or None if it is gone."""
    try:
        return spark.read.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n") \
            .option("escape", '"').csv(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_reports(m: StopModel, out_dir: str) -> dict[str, DataFrame]:
    """The reports of `report_results`, read from where `named_reports` and `advanced_views` stored them; empty if gone."""
    spark = m.stops.sparkSession
    views = {query: os.path.join(out_dir, "views", view) for view, query in ADVANCED_VIEWS.items()}
    found = {name: (_read_report(spark, views.get(name, os.path.join(out_dir, "reports", name)), df.schema), df.schema)
             for name, df in report_results(m).items()}
    return {name: spark.createDataFrame([], schema) if df is None else df for name, (df, schema) in found.items()}


def stored_report_checks(m: StopModel) -> DataFrame:
    """<report>_stored: rows that each report written from this model lacks, or has too many, when read back.

    A report that is gone lacks all its rows, and at least one.
    """
    spark = m.stops.sparkSession

    def difference(path: str, rows: int) -> int:
        stored = _read_report(spark, path, StructType([StructField("first", StringType())]))
        return max(rows, 1) if stored is None else abs(stored.count() - rows)

    found = run_all([(path, lambda p=path, n=rows: difference(p, n)) for path, rows in m.memo("written_reports", dict).items()])
    return spark.createDataFrame([(f"{os.path.basename(p)}_stored", n, checks.ERROR) for p, n in found.items()],
                                 schemas.CHECK_RESULT)


def named_reports(model: StopModel, out_dir: str) -> DataFrame:
    """Run the fourteen named reports, save each as a CSV report folder and return their row counts."""
    frames = named_report_frames(model)
    _require_names([n for n, _ in frames], NAMED_REPORTS, "named reports")
    counts = _write_reports(model, dict(frames), os.path.join(out_dir, "reports"))
    return _counts_frame(model.stops.sparkSession, REPORT_COUNTS, counts)


# View name -> query name whose rows the view holds.
ADVANCED_VIEWS = {
    "vw_stop_route_counts": "stop_route_counts",
    "vw_route_stop_counts": "route_stop_counts",
    "vw_transfer_stops": "transfer_stops",
    "vw_top_transfer_stops": "ranked_transfer_stops",
    "vw_route_pairs_by_stop": "route_pairs_by_stop",
    "vw_route_pair_common_stop_counts": "route_pair_common_stop_counts",
    "vw_top_route_pairs": "ranked_route_pairs",
    "vw_stops_without_routes": "stops_without_routes_list",
    "vw_invalid_coordinate_stops": "invalid_coordinate_list",
    "vw_duplicate_stop_names": "duplicate_name_stops",
}


def _route_lists(m: StopModel) -> DataFrame:
    """The routes of each stop as one list, kept for every report on pairs: far less than the pairs themselves."""
    return m.memo("route_lists", lambda: route_lists(m.stop_routes).persist(StorageLevel.MEMORY_AND_DISK))


def pair_counts(m: StopModel) -> DataFrame:
    """Route pair counts of a model, computed once and kept for every report that needs them."""
    return m.memo("pair_counts", lambda: reports.route_pair_common_stop_counts(m.stop_routes, _route_lists(m))
                  .persist(StorageLevel.MEMORY_AND_DISK))


def report_results(m: StopModel) -> dict[str, DataFrame]:
    """The analysis views and the reports checked with them, by query name.

    They are built once per model and kept (memory, then disk) on first use, so exporting, checking and
    validating them later computes each only once; `StopModel.release` drops them. The pairs at each stop, by far
    the largest, are read off the kept lists of routes each time.
    """
    return dict(m.memo("report_results", lambda: {
        name: df if name in ("route_pair_common_stop_counts", "route_pairs_by_stop")
        else df.persist(StorageLevel.MEMORY_AND_DISK)
        for name, df in _report_frames(m).items()}))


def _report_frames(m: StopModel) -> dict[str, DataFrame]:
    pairs = pair_counts(m)
    return {
        "stop_route_counts": reports.stop_route_counts(m.stops, m.stop_routes),
        "route_stop_counts": reports.route_stop_counts(m.routes, m.stop_routes),
        "transfer_stops": reports.transfer_stops(m.stops, m.stop_routes),
        "ranked_transfer_stops": reports.ranked_transfer_stops(m.stops, m.stop_routes),
        "route_pairs_by_stop": reports.route_pairs_by_stop(m.stops, m.stop_routes, _route_lists(m)),
        "route_pair_common_stop_counts": pairs,
        "ranked_route_pairs": reports.ranked_route_pairs(pairs),
        "stops_without_routes_list": reports.stops_without_routes(m.stops, m.stop_routes),
        "invalid_coordinate_list": lookups.invalid_coordinate_list(m.stops),
        "duplicate_name_stops": reports.duplicate_name_stops(m.stops),
        "duplicate_stop_names": reports.duplicate_stop_names(m.stops),
        "top_10_routes": reports.top_routes(m.routes, m.stop_routes, 10),
        "top_10_stops": reports.top_stops(m.stops, m.stop_routes, 10),
    }


def advanced_views(model: StopModel, out_dir: str) -> DataFrame:
    """Register (or replace) the ten analysis views, export each as CSV, check them, return their row counts."""
    spark = model.stops.sparkSession
    results = report_results(model)
    for view, query in ADVANCED_VIEWS.items():
        results[query].createOrReplaceTempView(view)
    counts = _write_reports(model, {view: spark.table(view) for view in ADVANCED_VIEWS}, os.path.join(out_dir, "views"))
    checks.raise_on_errors(report_checks(model))
    return _counts_frame(spark, VIEW_COUNTS, counts)


def report_checks(m: StopModel) -> DataFrame:
    """The report and view checks of a model, evaluated once: the reports are kept and never change."""
    return m.memo("report_checks", lambda: evaluate_checks(checks.report_check_frames(report_results(m))))


# Download files: the columns of each report, and the headers that readers of the files see.
_ISSUE_HEADERS = {"id": "id", "issue_type": "sorun_turu", "stop_id": "durak_id", "field_name": "alan_adi", "raw_value": "ham_deger",
                  "source_row_number": "kaynak_satir_numarasi", "description": "sorun_aciklamasi"}
_STOP_HEADERS = {c: c for c in ("stop_id", "stop_name", "latitude", "longitude", "has_valid_coordinate")}
DOWNLOADS = StructType([StructField("report_name", StringType()), StructField("header", StringType()), StructField("row_count", LongType())])


def export_quality_reports(model: StopModel, out_dir: str) -> DataFrame:
    """Write the three quality reports offered for download as CSV folders; return name, header and rows of each.

    Read back with line breaks allowed and '"' as escape, every value is unchanged; nulls are empty fields.
    """
    m = model.persisted()
    files = {
        "filtrelenen_veri_kalitesi_sorunlari": (m.data_quality_issues, _ISSUE_HEADERS),
        "reddedilen_satirlar": (lookups.rejected_row_issues(m.data_quality_issues), _ISSUE_HEADERS),
        "gecersiz_koordinatlar": (lookups.unlocatable_stops(m.stops), _STOP_HEADERS),
    }
    counts = run_all([(name, lambda n=name, df=df, headers=headers: sinks.write_csv_report(df, os.path.join(out_dir, n), headers=headers))
                      for name, (df, headers) in files.items()])
    return m.stops.sparkSession.createDataFrame(
        [(name, ",".join(headers.values()), counts[name]) for name, (_, headers) in files.items()], DOWNLOADS)


# Live arrivals

def store_arrivals(captures: DataFrame, out_dir: str) -> DataFrame:
    """Replace the tables arrivals and unusable_captures in `out_dir`; return the arrivals as stored."""
    answers = arrivals.parsed_answers(captures).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_parquet(arrivals.arrivals(answers), table_path(out_dir, "arrivals"))
        sinks.write_parquet(arrivals.unusable_captures(captures, answers), table_path(out_dir, "unusable_captures"))
    finally:
        answers.unpersist()
    return captures.sparkSession.read.parquet(table_path(out_dir, "arrivals"))


def map_tiles(model: StopModel, out_dir: str) -> DataFrame:
    """Replace the table map_tiles in `out_dir`, a folder for each zoom level; return it as stored."""
    path = table_path(out_dir, "map_tiles")
    tiles = areas.map_tiles(model.stops, model.stop_routes)
    tiles.hint("rebalance", "zoom").write.mode("overwrite").partitionBy("zoom").parquet(path)
    return model.stops.sparkSession.read.schema(tiles.schema).parquet(path).select(*tiles.columns)


# Graph jobs

def route_network_job(model: StopModel, out_dir: str) -> DataFrame:
    """Write route_connections, route_metrics and the one-row summary (JSON); return the summary as stored."""
    spark = model.stops.sparkSession
    links = reports.route_links(pair_counts(model))
    metrics = graph.route_metrics(links).persist(StorageLevel.MEMORY_AND_DISK)
    base = os.path.join(out_dir, "route_network")
    summary_path = os.path.join(base, "route_network_summary")
    run_all([
        ("route_connections", lambda: sinks.write_csv_report(
            reports.route_connections(pair_counts(model)), os.path.join(base, "route_connections"))),
        ("route_metrics", lambda: sinks.write_csv_report(metrics, os.path.join(base, "route_metrics"))),
        ("summary", lambda: sinks.write_json_report(
            graph.route_network_summary(links, metrics).coalesce(1), summary_path)),
    ])
    metrics.unpersist()
    return spark.read.schema(ROUTE_NETWORK_SUMMARY).json(summary_path)


def bipartite_network_job(model: StopModel, out_dir: str) -> DataFrame:
    """Build the stop-route graph and its components, write six reports, return the stored network summary.

    Fails when the edge count differs from the bridge row count.
    """
    spark = model.stops.sparkSession
    edges = graph.bipartite_edges(model.stop_routes)
    checks.raise_on_errors(checks.check_edges(model.stop_routes, edges))
    components = model.memo("components", lambda: graph.Components(model.stops, model.stop_routes))
    table = components.table()
    base = os.path.join(out_dir, "bipartite_network")
    summary_path = os.path.join(base, "network_summary")
    outputs = {
        "connected_components": table,
        "top_transfer_hubs": reports.top_transfer_hubs(model.stops, model.stop_routes),
        "network_top_routes": graph.network_top_routes(model.stop_routes),
        "route_connections": reports.route_connections(pair_counts(model)),
        "isolated_stops": graph.isolated_stops(model.stops, model.stop_routes),
        "network_summary": graph.network_summary(model.stops, model.routes, model.stop_routes, table).coalesce(1),
    }
    run_all([(name, lambda n=name, df=df: sinks.write_csv_report(df, os.path.join(base, n)))
             for name, df in outputs.items()])
    return spark.read.schema(NETWORK_SUMMARY).option("header", True).csv(summary_path)


# Validation

def validation_report(model: StopModel) -> DataFrame:
    """Every integrity, domain, count, network and report check as (check_name, violations, severity) rows.

    Reports written from the model are read back; give a `stored_model` to check stored tables, with `stored_reports`
    as its results to check the rows of stored reports.

    The checks run as separate concurrent jobs; only their result rows (a few dozen) reach the driver.
    """
    m = model
    tables = {"stops": m.stops, "routes": m.routes, "stop_routes": m.stop_routes,
              "data_quality_issues": m.data_quality_issues, "rejected_rows": m.rejected_rows}
    connections = reports.route_links(pair_counts(m))
    routeless = checks.check_routeless_stops(m.stops, m.stop_routes, m.data_quality_issues).select(
        F.lit("routeless_stops_vs_route_issues").alias("check_name"), F.abs(F.col("difference")).alias("violations"),
        F.lit(checks.WARNING).alias("severity"))
    frames = [
        checks.check_table_contract(tables),
        checks.check_keys(m.stops, m.stop_routes, m.routes),
        checks.check_foreign_keys(m.stops, m.stop_routes, m.routes),
        checks.check_domains(m.stops, m.routes, m.stop_routes, m.rejected_rows),
        checks.check_coordinates(m.stops),
        routeless,
        checks.check_network(m.stop_routes, graph.bipartite_edges(m.stop_routes), m.routes,
                             graph.route_metrics(connections)),
    ]
    if m.parsed is not None:
        frames.append(checks.check_row_counts(m.feed, m.parsed, m.stops, m.rejected_rows))
    return evaluate_checks(frames).unionByName(report_checks(m)).unionByName(stored_report_checks(m))


def evaluate_checks(frames: list[DataFrame]) -> DataFrame:
    """Run independent check queries side by side and gather their few result rows into one small frame."""
    spark = frames[0].sparkSession
    rows = run_all([(str(i), lambda f=f: f.collect()) for i, f in enumerate(frames)])
    return spark.createDataFrame([tuple(r) for part in rows.values() for r in part], schemas.CHECK_RESULT)


def validate_outputs(model: StopModel, out_dir: str, fail: bool = True) -> DataFrame:
    """Run every check, store the report as CSV and return it as stored; error violations raise when `fail`."""
    path = os.path.join(out_dir, "validation")
    sinks.write_csv_report(validation_report(model).coalesce(1), path)
    stored = model.stops.sparkSession.read.schema(schemas.CHECK_RESULT).option("header", True).csv(path)
    if fail:
        checks.raise_on_errors(stored)
    return stored


# Full refresh

RUN_SUMMARY = StructType([StructField("run_status", StringType())] +
                         [StructField(n, LongType()) for n in COUNT_NAMES])


@dataclass
class RunLog:
    """Status, counts and stage durations of one refresh run, and the rows of each table that cleaning stored."""

    status: str = "running"
    counts: dict[str, int | None] = field(default_factory=lambda: {n: None for n in COUNT_NAMES})
    stages: list[dict] = field(default_factory=list)
    cleaned: dict[str, int] = field(default_factory=dict)

    def as_json(self) -> str:
        return json.dumps({"run_status": self.status, "counts": self.counts, "stages": self.stages})


STAGES = ["clean_feed", "load_model_tables", "named_reports", "advanced_views", "route_network_job",
          "bipartite_network_job", "validate_outputs"]


def end_to_end_refresh(feed: DataFrame, out_dir: str, stage_hook=None) -> DataFrame:
    """Run every stage in order from the raw feed, stopping at the first failure.

    Returns one row: run_status and the eight record counts (null when not yet known). A run summary with
    status, counts and stage durations is written under `out_dir/run_summary` in every case. A rerun
    rebuilds everything from the feed and replaces every output. `stage_hook(name)` runs at the start of each
    stage (for logging or job grouping); if it raises, that stage fails.
    """
    spark = feed.sparkSession
    log = RunLog()
    built = StopModel.from_feed(feed).persisted()
    model = built
    try:
        for stage in STAGES:
            start = time.time()
            try:
                if stage_hook is not None:
                    stage_hook(stage)
                if stage == "named_reports":
                    # Reports and later stages read the stored tables, as a separate reporting run would.
                    model = stored_model(spark, os.path.join(out_dir, "tables"), built)
                _run_stage(stage, model, spark, out_dir, log)
            except Exception as exc:
                log.stages.append({"stage": stage, "status": "failed", "seconds": round(time.time() - start, 3),
                                   "error": f"{type(exc).__name__}: {exc}"})
                log.status = "failed"
                break
            log.stages.append({"stage": stage, "status": "success", "seconds": round(time.time() - start, 3)})
        else:
            log.status = "success"
    finally:
        _write_run_summary(spark, log, os.path.join(out_dir, "run_summary"))
        model.release()
        built.release()
    row = [log.status] + [log.counts[n] for n in COUNT_NAMES]
    return spark.createDataFrame([tuple(row)], RUN_SUMMARY)


def _run_stage(stage: str, model: StopModel, spark: SparkSession, out_dir: str, log: RunLog) -> None:
    tables_dir = os.path.join(out_dir, "tables")
    if stage == "clean_feed":
        written = {r.table_name: r.row_count for r in clean_feed(model, tables_dir).collect()}
        log.cleaned = written
        raw = cleaning.count_feed_records(model.feed).first()[0]
        log.counts.update(raw_record_count=raw, clean_stop_count=written["stops"],
                          rejected_record_count=written["rejected_rows"],
                          stop_route_relation_count=written["stop_routes"],
                          data_quality_issue_count=written["data_quality_issues"])
    elif stage == "load_model_tables":
        written = {r.table_name: r.row_count for r in load_model_tables(model, tables_dir, log.cleaned).collect()}
        log.counts["unique_route_count"] = written["routes"]
        flags = spark.read.parquet(table_path(tables_dir, "stops")).agg(
            F.count_if(F.col("has_valid_coordinate") == 1), F.count_if(F.col("has_valid_coordinate") == 0)).first()
        log.counts.update(valid_coordinate_count=flags[0], invalid_coordinate_count=flags[1])
    elif stage == "named_reports":
        named_reports(model, out_dir).collect()
    elif stage == "advanced_views":
        advanced_views(model, out_dir).collect()
    elif stage == "route_network_job":
        route_network_job(model, out_dir).collect()
    elif stage == "bipartite_network_job":
        bipartite_network_job(model, out_dir).collect()
    elif stage == "validate_outputs":
        validate_outputs(model, out_dir).collect()


def _write_run_summary(spark: SparkSession, log: RunLog, path: str) -> None:
    spark.createDataFrame([(log.as_json(),)], "summary string").coalesce(1).write.mode("overwrite").text(path)
