"""One callable per query, each taking (spark, tables_dir) and returning a lazy DataFrame.

`tables_dir` is the folder holding `stop_feed.parquet` (and, for the probe and run-log queries,
`arrival_captures.parquet`, `run_stages.parquet` and `run_metrics.parquet`). The model built from the
feed is persisted once per session and folder, so a dashboard or a report run pays for cleaning once.
Parameters default to the values a dashboard opens with.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import areas, arrivals, checks, cleaning, critical, graph, lookups, nearest, reports, responses, rides, runs
from transitlens.plans import jobs
from transitlens.plans.model import StopModel, model_for
from transitlens.session import fresh_subdir, output_root
from transitlens.sources.tables import read_arrival_captures, read_run_metrics, read_run_stages, read_stop_feed, table_path, table_version


def _pair_counts(m: StopModel) -> DataFrame:
    return jobs.pair_counts(m)


#: Raise this when the cleaning rules change, so that tables stored by the old rules aren't used any more.
CLEANING_RULES = 1


def _stored(spark: SparkSession, tables_dir: str) -> StopModel:
    """The model as tables, stored once per content of the feed, so that a lookup's filters reach the scan.

    A note beside the tables, written once they are complete, tells later sessions where those of this feed are.
    """
    m = model_for(spark, tables_dir)

    def store() -> str:
        base = os.path.join(job_dir(spark, tables_dir), "lookups")
        note = os.path.join(base, f"feed-{CLEANING_RULES}-{table_version(spark, table_path(tables_dir, 'stop_feed'))}")
        try:
            known = spark.read.text(note).first()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            known = None
        if known:
            return known.value
        folder = fresh_subdir(base, "tables")
        jobs.load_model_tables(m, folder, {r.table_name: r.row_count for r in jobs.clean_feed(m, folder).collect()})
        spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("overwrite").text(note)
        return folder

    return jobs.stored_model(spark, m.memo("lookup_tables", store), m)


def _components(m: StopModel) -> graph.Components:
    return m.memo("components", lambda: graph.Components(m.stops, m.stop_routes))


# Cleaning

def parse_stop_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's raw ID cell and the 64-bit stop ID read from it exactly (null when not a whole number)."""
    return cleaning.parsed_stop_ids(model_for(spark, tables_dir).parsed)


def repair_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's repaired latitude and longitude, each nulled outside the city box, and the validity flag."""
    return cleaning.repaired_coordinates(model_for(spark, tables_dir).parsed)


def parse_route_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's route list split into valid (all-digit) and invalid tokens, first occurrences in order."""
    return cleaning.parsed_route_lists(model_for(spark, tables_dir).parsed)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows without a usable stop ID, with their raw cells and the reason."""
    return model_for(spark, tables_dir).rejected_rows


def clean_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stops table: one row per stop ID, attributes from its first feed row."""
    return model_for(spark, tables_dir).stops


def stop_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-route bridge, merged over every feed row of each stop ID."""
    return model_for(spark, tables_dir).stop_routes


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route dimension: distinct route numbers of the bridge."""
    return model_for(spark, tables_dir).routes


def data_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered issue log: one row per broken rule per feed row."""
    return model_for(spark, tables_dir).data_quality_issues


def repeated_stop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop IDs with several feed rows, and how many names, places and route sets those rows give."""
    return cleaning.repeated_stop_records(model_for(spark, tables_dir).parsed)


def count_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records holding at least one non-blank cell."""
    return cleaning.count_feed_records(model_for(spark, tables_dir).feed)


def model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight record counts of a run, in one row."""
    return jobs.model_counts(model_for(spark, tables_dir))


# Reports

def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline figures in one row."""
    m = model_for(spark, tables_dir)
    return reports.kpis(m.stops, m.routes, m.stop_routes, m.data_quality_issues)


def stop_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes per stop, zero included."""
    m = model_for(spark, tables_dir)
    return reports.stop_route_counts(m.stops, m.stop_routes)


def route_stop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per route, busiest first, ties in numeric route order."""
    m = model_for(spark, tables_dir)
    return reports.route_stop_counts(m.routes, m.stop_routes)


def transfer_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops where at least two routes meet."""
    m = model_for(spark, tables_dir)
    return reports.transfer_stops(m.stops, m.stop_routes)


def stops_with_more_than_five_routes(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Stops with more than `threshold` routes, busiest first."""
    m = model_for(spark, tables_dir)
    return reports.stops_with_more_than_routes(m.stops, m.stop_routes, threshold)


def single_route_stop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stops served by exactly one route."""
    return reports.single_route_stop_count(model_for(spark, tables_dir).stop_routes)


def duplicate_stop_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stop names held by more than one stop, with how many."""
    return reports.duplicate_stop_names(model_for(spark, tables_dir).stops)


def duplicate_name_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops whose exact name another stop also has."""
    return reports.duplicate_name_stops(model_for(spark, tables_dir).stops)


def stops_without_routes_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops no route serves."""
    m = model_for(spark, tables_dir)
    return reports.stops_without_routes(m.stops, m.stop_routes)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues per issue type, most frequent first."""
    return reports.data_quality_summary(model_for(spark, tables_dir).data_quality_issues)


def quality_issue_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct issue types, for a filter list."""
    return reports.quality_issue_types(model_for(spark, tables_dir).data_quality_issues)


def route_pairs_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of routes meeting at each stop."""
    m = model_for(spark, tables_dir)
    return reports.route_pairs_by_stop(m.stops, m.stop_routes)


def route_pair_common_stop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared stops of every meeting route pair."""
    return _pair_counts(model_for(spark, tables_dir))


def ranked_transfer_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops with a route, dense-ranked by route count."""
    m = model_for(spark, tables_dir)
    return reports.ranked_transfer_stops(m.stops, m.stop_routes)


def ranked_route_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting route pairs, dense-ranked by shared stops."""
    return reports.ranked_route_pairs(_pair_counts(model_for(spark, tables_dir)))


def top_10_routes(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The `limit` routes serving the most stops."""
    m = model_for(spark, tables_dir)
    return reports.top_routes(m.routes, m.stop_routes, limit)


def top_10_stops(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The `limit` stops served by the most routes."""
    m = model_for(spark, tables_dir)
    return reports.top_stops(m.stops, m.stop_routes, limit)


def route_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All routes in natural order, for a route picker."""
    return reports.route_options(model_for(spark, tables_dir).routes)


def transfer_hubs(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The `limit` busiest transfer stops with coordinates and their routes in numeric order."""
    m = model_for(spark, tables_dir)
    return reports.transfer_hubs(m.stops, m.stop_routes, limit)


def top_transfer_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop with two or more routes, its routes listed in text order."""
    m = model_for(spark, tables_dir)
    return reports.top_transfer_hubs(m.stops, m.stop_routes)


def top_hubs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first `k` hubs by route count, labelled for charts."""
    m = model_for(spark, tables_dir)
    return reports.top_hubs(m.stops, m.stop_routes, k)


def top_route_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The `k` route pairs sharing the most stops, labelled for charts."""
    return reports.top_route_pairs(_pair_counts(model_for(spark, tables_dir)), k)


def stop_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stops have each route count, zero included."""
    m = model_for(spark, tables_dir)
    return reports.stop_degree_distribution(m.stops, m.stop_routes)


# Lookups

def invalid_coordinate_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops whose coordinates are not valid."""
    return lookups.invalid_coordinate_list(model_for(spark, tables_dir).stops)


def unlocatable_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops that cannot be placed on a map."""
    return lookups.unlocatable_stops(model_for(spark, tables_dir).stops)


def mappable_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points: stops with valid coordinates."""
    return lookups.mappable_stops(model_for(spark, tables_dir).stops)


def stop_detail(spark: SparkSession, tables_dir: str, stop_id: int = 10007) -> DataFrame:
    """One stop by ID."""
    return lookups.stop_detail(_stored(spark, tables_dir).stops, stop_id)


def routes_for_stop(spark: SparkSession, tables_dir: str, stop_id: int = 10007) -> DataFrame:
    """The routes of one stop, in numeric order."""
    return lookups.routes_for_stop(_stored(spark, tables_dir).stop_routes, stop_id)


def stops_for_route(spark: SparkSession, tables_dir: str, route_number: str = "2") -> DataFrame:
    """The stops of one route."""
    m = _stored(spark, tables_dir)
    return lookups.stops_for_route(m.stops, m.stop_routes, route_number)


def route_stop_map(spark: SparkSession, tables_dir: str, route_number: str = "1") -> DataFrame:
    """Map points of one route's stops."""
    m = _stored(spark, tables_dir)
    return lookups.route_stop_map(m.stops, m.stop_routes, route_number)


def common_stops(spark: SparkSession, tables_dir: str, route_1: str = "1", route_2: str = "2") -> DataFrame:
    """Stops served by both of two routes."""
    m = _stored(spark, tables_dir)
    return lookups.common_stops(m.stops, m.stop_routes, route_1, route_2)


def shared_routes_for_route(spark: SparkSession, tables_dir: str, route_number: str = "2") -> DataFrame:
    """Routes sharing stops with one route, and how many."""
    return lookups.shared_routes_for_route(_stored(spark, tables_dir).stop_routes, route_number)


def quality_issues_by_type(spark: SparkSession, tables_dir: str, issue_type: str = "Geçersiz koordinat") -> DataFrame:
    """The issue log filtered by type (empty or the all-types value shows all)."""
    return lookups.quality_issues_by_type(model_for(spark, tables_dir).data_quality_issues, issue_type)


def rejected_row_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of rejected rows or about missing or invalid stop IDs."""
    return lookups.rejected_row_issues(model_for(spark, tables_dir).data_quality_issues)


def search_hubs_by_name(spark: SparkSession, tables_dir: str, search_text: str = " aktarma ") -> DataFrame:
    """Transfer hubs whose name contains the search text (A-Z case folded)."""
    m = _stored(spark, tables_dir)
    return lookups.search_hubs_by_name(m.stops, m.stop_routes, search_text)


def search_hubs_by_id(spark: SparkSession, tables_dir: str, search_text: str = "1000") -> DataFrame:
    """Transfer hubs whose stop ID contains the search text."""
    m = _stored(spark, tables_dir)
    return lookups.search_hubs_by_id(m.stops, m.stop_routes, search_text)


# Graph

def bipartite_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node list of the stop-route graph."""
    m = model_for(spark, tables_dir)
    return graph.bipartite_nodes(m.stops, m.routes)


def bipartite_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge list of the stop-route graph."""
    return graph.bipartite_edges(model_for(spark, tables_dir).stop_routes)


def component_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected component of every node of the stop-route graph."""
    return _components(model_for(spark, tables_dir)).membership()


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the stop-route graph with their sizes."""
    return _components(model_for(spark, tables_dir)).table()


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and connectivity of the stop-route graph as metric rows."""
    m = model_for(spark, tables_dir)
    return graph.network_summary(m.stops, m.routes, m.stop_routes, _components(m).table())


def network_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route degrees in the graph, ties in text order."""
    return graph.network_top_routes(model_for(spark, tables_dir).stop_routes)


def route_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted route-to-route graph."""
    return reports.route_connections(_pair_counts(model_for(spark, tables_dir)))


def isolated_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops without any edge, with a zero route count."""
    m = model_for(spark, tables_dir)
    return graph.isolated_stops(m.stops, m.stop_routes)


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and weighted degree of each route in the route graph."""
    return graph.route_metrics(reports.route_links(_pair_counts(model_for(spark, tables_dir))))


def route_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the route graph and its best-connected route."""
    connections = reports.route_links(_pair_counts(model_for(spark, tables_dir)))
    return graph.route_network_summary(connections, graph.route_metrics(connections))


def critical_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops whose closure splits the network, with the groups that are left."""
    m = model_for(spark, tables_dir)
    return critical.critical_stops(m.stops, m.stop_routes)


def fewest_rides_from_stop(spark: SparkSession, tables_dir: str, stop_id: int = 10007) -> DataFrame:
    """The fewest rides from one stop to every other."""
    m = model_for(spark, tables_dir)
    return rides.fewest_rides(m.stops, m.stop_routes, stop_id)


def nearest_served_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stop without routes, the nearest stop that has one."""
    m = model_for(spark, tables_dir)
    return nearest.nearest_served_stops(m.stops, m.stop_routes)


def stop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other stops a passenger reaches from each stop without changing, and with one change at most."""
    m = model_for(spark, tables_dir)
    return rides.stop_reach(m.stops, m.stop_routes)


def stop_areas(spark: SparkSession, tables_dir: str, max_distance_m: float = 2000.0) -> DataFrame:
    """Neighbouring stops of the same name as one place, with the routes found there."""
    m = model_for(spark, tables_dir)
    return areas.stop_areas(m.stops, m.stop_routes, max_distance_m)


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tiles of a stop map at every zoom level, written as a table and read back."""
    return jobs.map_tiles(model_for(spark, tables_dir), job_dir(spark, tables_dir))


# Checks

def _model_tables(m: StopModel) -> dict[str, DataFrame]:
    return {"stops": m.stops, "routes": m.routes, "stop_routes": m.stop_routes,
            "data_quality_issues": m.data_quality_issues, "rejected_rows": m.rejected_rows}


def check_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns and non-empty core tables."""
    return checks.check_table_contract(_model_tables(model_for(spark, tables_dir)))


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key rules: unique non-null stop IDs, unique bridge pairs and routes."""
    m = model_for(spark, tables_dir)
    return checks.check_keys(m.stops, m.stop_routes, m.routes)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows whose stop or route is missing."""
    m = model_for(spark, tables_dir)
    return checks.check_foreign_keys(m.stops, m.stop_routes, m.routes)


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag domain, blank routes, lineage of rejected rows."""
    m = model_for(spark, tables_dir)
    return checks.check_domains(m.stops, m.routes, m.stop_routes, m.rejected_rows)


def check_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate flags against the coordinates."""
    return checks.check_coordinates(model_for(spark, tables_dir).stops)


def check_routeless_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routeless stops against logged route issues (a warning when they differ)."""
    m = model_for(spark, tables_dir)
    return checks.check_routeless_stops(m.stops, m.stop_routes, m.data_quality_issues)


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row accounted for; no more stops than distinct IDs."""
    m = model_for(spark, tables_dir)
    return checks.check_row_counts(m.feed, m.parsed, m.stops, m.rejected_rows)


def check_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph edges against the bridge; routes meeting no other (warning)."""
    m = model_for(spark, tables_dir)
    connections = reports.route_links(_pair_counts(m))
    return checks.check_network(m.stop_routes, graph.bipartite_edges(m.stop_routes), m.routes,
                                graph.route_metrics(connections))


def check_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariants of the reports and analysis views."""
    return checks.check_reports(jobs.report_results(model_for(spark, tables_dir)))


# Captured arrivals responses

def response_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, error and snippet of every captured response."""
    return responses.response_shapes(read_arrival_captures(spark, tables_dir))


def response_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and value types of every captured response."""
    return responses.response_fields(read_arrival_captures(spark, tables_dir))


def api_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One probe record per captured response."""
    return responses.probe_records(read_arrival_captures(spark, tables_dir))


def response_shape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures, stops asked and mean latency per response shape and error."""
    return responses.response_shape_summary(read_arrival_captures(spark, tables_dir))


def store_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed arrivals and the captures without a usable answer as tables; return the arrivals as stored."""
    return jobs.store_arrivals(read_arrival_captures(spark, tables_dir), os.path.join(job_dir(spark, tables_dir), "live"))


def live_route_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's stop-route links beside the routes seen live at each stop."""
    answers = arrivals.parsed_answers(read_arrival_captures(spark, tables_dir))
    return arrivals.live_route_check(model_for(spark, tables_dir).stop_routes, answers)


def route_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of live answers that never mention a route, for every route that could have been mentioned."""
    answers = arrivals.parsed_answers(read_arrival_captures(spark, tables_dir))
    return arrivals.route_silences(model_for(spark, tables_dir).stop_routes, answers)


# Run log

def stage_timing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful stage runs and their durations per harness and stage."""
    return runs.stage_timing_summary(read_run_stages(spark, tables_dir))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the counts reported by repeated successful runs over one input file."""
    return runs.compare_runs(read_run_stages(spark, tables_dir), read_run_metrics(spark, tables_dir))


# Jobs: each writes under the session's output folder, in a folder kept per input folder, so a rerun on the
# same input replaces its earlier outputs.

def job_dir(spark: SparkSession, tables_dir: str) -> str:
    """The output folder of jobs over `tables_dir`: under `output_root`, named after the input folder."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return os.path.join(output_root(spark), f"{os.path.basename(os.path.normpath(tables_dir))}-{tag}")


def export_quality_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three quality reports written as CSV with display headers; header and rows per report."""
    return jobs.export_quality_reports(model_for(spark, tables_dir), os.path.join(job_dir(spark, tables_dir), "downloads"))


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning job: check, then write stops, bridge, issues and rejected rows; rows written per table."""
    return jobs.clean_feed(model_for(spark, tables_dir), os.path.join(job_dir(spark, tables_dir), "tables"))


def load_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model load: check, then replace the four model tables; rows stored per table."""
    return jobs.load_model_tables(model_for(spark, tables_dir), os.path.join(job_dir(spark, tables_dir), "tables"))


def named_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen named reports written as CSV; rows per report."""
    return jobs.named_reports(model_for(spark, tables_dir), job_dir(spark, tables_dir))


def advanced_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten analysis views registered, exported and checked; rows per view."""
    return jobs.advanced_views(model_for(spark, tables_dir), job_dir(spark, tables_dir))


def route_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-graph job: write connections, metrics and summary; return the summary."""
    return jobs.route_network_job(model_for(spark, tables_dir), job_dir(spark, tables_dir))


def bipartite_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-route graph job: write components and reports; return the network summary."""
    return jobs.bipartite_network_job(model_for(spark, tables_dir), job_dir(spark, tables_dir))


def validate_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check over the tables and reports as stored, read back; they are stored first if this feed's aren't yet."""
    m, out_dir = model_for(spark, tables_dir), job_dir(spark, tables_dir)
    m.memo("outputs", lambda: [job(spark, tables_dir) for job in (clean_feed, load_model_tables, named_reports, advanced_views)])
    stored = jobs.stored_model(spark, os.path.join(out_dir, "tables"), m)
    stored.derived |= {"written_reports": m.derived["written_reports"], "report_results": jobs.stored_reports(m, out_dir)}
    report = jobs.validate_outputs(stored, out_dir, fail=False)
    stored.release()
    return report


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order from the feed; status and record counts of the run."""
    return jobs.end_to_end_refresh(read_stop_feed(spark, tables_dir),
                                   os.path.join(job_dir(spark, tables_dir), "refresh"))


# One-row counts of the named reports

def total_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stops."""
    return reports.single_count(model_for(spark, tables_dir).stops, "total_stops")


def valid_coordinate_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stops with valid coordinates."""
    return reports.flag_count(model_for(spark, tables_dir).stops, 1, "valid_coordinate_stops")


def invalid_coordinate_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stops without valid coordinates."""
    return reports.flag_count(model_for(spark, tables_dir).stops, 0, "invalid_coordinate_stops")


def stops_without_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stops no route serves."""
    m = model_for(spark, tables_dir)
    return reports.single_count(reports.stops_without_routes(m.stops, m.stop_routes), "stops_without_routes")


def total_unique_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of routes."""
    return reports.single_count(model_for(spark, tables_dir).routes, "total_unique_routes")


def total_stop_route_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bridge rows."""
    return reports.single_count(model_for(spark, tables_dir).stop_routes, "total_stop_route_relations")


def total_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of logged issues."""
    return reports.single_count(model_for(spark, tables_dir).data_quality_issues, "total_quality_issues")


def stop_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop names that differ only by case, accents or Unicode form."""
    return reports.stop_name_variants(model_for(spark, tables_dir).stops)


def capture_latency_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and latency of the arrivals service per stop asked."""
    return responses.capture_latency_by_stop(read_arrival_captures(spark, tables_dir))
