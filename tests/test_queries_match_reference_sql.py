"""Every query over the stop feed, the captures and the run log against its reference SQL in DuckDB.

Runs on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys). Rows are compared as
bags; queries whose order is part of their result are also compared row by row.
"""

from __future__ import annotations

import pytest

from tests.conftest import as_bag, duck_over, norm
from transitlens.operators import checks_reference_sql as check_sql
from transitlens.operators import cleaning_reference_sql as clean_sql
from transitlens.operators import graph_reference_sql as graph_sql
from transitlens.operators import reports_reference_sql as report_sql
from transitlens.operators import responses_reference_sql as response_sql
from transitlens.operators import runs_reference_sql as run_sql
from transitlens.plans import jobs_reference_sql as job_sql
from transitlens.plans import queries as q

CASES = {
    "parse_stop_ids": (q.parse_stop_ids, clean_sql.PARSE_STOP_IDS_SQL),
    "repair_coordinates": (q.repair_coordinates, clean_sql.REPAIR_COORDINATES_SQL),
    "parse_route_lists": (q.parse_route_lists, clean_sql.PARSE_ROUTE_LISTS_SQL),
    "rejected_rows": (q.rejected_rows, clean_sql.REJECTED_ROWS_SQL),
    "clean_stops": (q.clean_stops, clean_sql.CLEAN_STOPS_SQL),
    "stop_routes": (q.stop_routes, clean_sql.STOP_ROUTES_SQL),
    "routes": (q.routes, clean_sql.ROUTES_SQL),
    "data_quality_issues": (q.data_quality_issues, clean_sql.DATA_QUALITY_ISSUES_SQL),
    "count_feed_records": (q.count_feed_records, clean_sql.COUNT_FEED_RECORDS_SQL),
    "model_counts": (q.model_counts, clean_sql.MODEL_COUNTS_SQL),
    "total_stops": (q.total_stops, report_sql.TOTAL_STOPS_SQL),
    "valid_coordinate_stops": (q.valid_coordinate_stops, report_sql.VALID_COORDINATE_STOPS_SQL),
    "invalid_coordinate_stops": (q.invalid_coordinate_stops, report_sql.INVALID_COORDINATE_STOPS_SQL),
    "stops_without_routes": (q.stops_without_routes, report_sql.STOPS_WITHOUT_ROUTES_SQL),
    "total_unique_routes": (q.total_unique_routes, report_sql.TOTAL_UNIQUE_ROUTES_SQL),
    "total_stop_route_relations": (q.total_stop_route_relations, report_sql.TOTAL_STOP_ROUTE_RELATIONS_SQL),
    "total_quality_issues": (q.total_quality_issues, report_sql.TOTAL_QUALITY_ISSUES_SQL),
    "kpis": (q.kpis, report_sql.KPIS_SQL),
    "stop_route_counts": (q.stop_route_counts, report_sql.STOP_ROUTE_COUNTS_SQL),
    "route_stop_counts": (q.route_stop_counts, report_sql.ROUTE_STOP_COUNTS_SQL),
    "transfer_stops": (q.transfer_stops, report_sql.TRANSFER_STOPS_SQL),
    "stops_with_more_than_five_routes": (q.stops_with_more_than_five_routes,
                                         report_sql.STOPS_WITH_MORE_THAN_FIVE_ROUTES_SQL),
    "single_route_stop_count": (q.single_route_stop_count, report_sql.SINGLE_ROUTE_STOP_COUNT_SQL),
    "duplicate_stop_names": (q.duplicate_stop_names, report_sql.DUPLICATE_STOP_NAMES_SQL),
    "duplicate_name_stops": (q.duplicate_name_stops, report_sql.DUPLICATE_NAME_STOPS_SQL),
    "stops_without_routes_list": (q.stops_without_routes_list, report_sql.STOPS_WITHOUT_ROUTES_LIST_SQL),
    "data_quality_summary": (q.data_quality_summary, report_sql.DATA_QUALITY_SUMMARY_SQL),
    "quality_issue_types": (q.quality_issue_types, report_sql.QUALITY_ISSUE_TYPES_SQL),
    "route_pairs_by_stop": (q.route_pairs_by_stop, report_sql.ROUTE_PAIRS_BY_STOP_SQL),
    "route_pair_common_stop_counts": (q.route_pair_common_stop_counts, report_sql.ROUTE_PAIR_COMMON_STOP_COUNTS_SQL),
    "ranked_transfer_stops": (q.ranked_transfer_stops, report_sql.RANKED_TRANSFER_STOPS_SQL),
    "ranked_route_pairs": (q.ranked_route_pairs, report_sql.RANKED_ROUTE_PAIRS_SQL),
    "top_10_routes": (q.top_10_routes, report_sql.TOP_10_ROUTES_SQL),
    "top_10_stops": (q.top_10_stops, report_sql.TOP_10_STOPS_SQL),
    "route_options": (q.route_options, report_sql.ROUTE_OPTIONS_SQL),
    "transfer_hubs": (q.transfer_hubs, report_sql.TRANSFER_HUBS_SQL),
    "top_transfer_hubs": (q.top_transfer_hubs, report_sql.TOP_TRANSFER_HUBS_SQL),
    "top_hubs": (q.top_hubs, report_sql.TOP_HUBS_SQL),
    "top_route_pairs": (q.top_route_pairs, report_sql.TOP_ROUTE_PAIRS_SQL),
    "stop_degree_distribution": (q.stop_degree_distribution, report_sql.STOP_DEGREE_DISTRIBUTION_SQL),
    "invalid_coordinate_list": (q.invalid_coordinate_list, report_sql.INVALID_COORDINATE_LIST_SQL),
    "unlocatable_stops": (q.unlocatable_stops, report_sql.UNLOCATABLE_STOPS_SQL),
    "mappable_stops": (q.mappable_stops, report_sql.MAPPABLE_STOPS_SQL),
    "stop_detail": (q.stop_detail, report_sql.STOP_DETAIL_SQL),
    "routes_for_stop": (q.routes_for_stop, report_sql.ROUTES_FOR_STOP_SQL),
    "stops_for_route": (q.stops_for_route, report_sql.STOPS_FOR_ROUTE_SQL),
    "route_stop_map": (q.route_stop_map, report_sql.ROUTE_STOP_MAP_SQL),
    "common_stops": (q.common_stops, report_sql.COMMON_STOPS_SQL),
    "shared_routes_for_route": (q.shared_routes_for_route, report_sql.SHARED_ROUTES_FOR_ROUTE_SQL),
    "quality_issues_by_type": (q.quality_issues_by_type, report_sql.QUALITY_ISSUES_BY_TYPE_SQL),
    "rejected_row_issues": (q.rejected_row_issues, report_sql.REJECTED_ROW_ISSUES_SQL),
    "search_hubs_by_name": (q.search_hubs_by_name, report_sql.SEARCH_HUBS_BY_NAME_SQL),
    "search_hubs_by_id": (q.search_hubs_by_id, report_sql.SEARCH_HUBS_BY_ID_SQL),
    "bipartite_nodes": (q.bipartite_nodes, report_sql.BIPARTITE_NODES_SQL),
    "bipartite_edges": (q.bipartite_edges, report_sql.BIPARTITE_EDGES_SQL),
    "component_membership": (q.component_membership, graph_sql.COMPONENT_MEMBERSHIP_SQL),
    "connected_components": (q.connected_components, graph_sql.CONNECTED_COMPONENTS_SQL),
    "network_summary": (q.network_summary, graph_sql.NETWORK_SUMMARY_SQL),
    "network_top_routes": (q.network_top_routes, report_sql.NETWORK_TOP_ROUTES_SQL),
    "route_connections": (q.route_connections, report_sql.ROUTE_CONNECTIONS_SQL),
    "isolated_stops": (q.isolated_stops, report_sql.ISOLATED_STOPS_SQL),
    "route_metrics": (q.route_metrics, report_sql.ROUTE_METRICS_SQL),
    "route_network_summary": (q.route_network_summary, report_sql.ROUTE_NETWORK_SUMMARY_SQL),
    "check_table_contract": (q.check_table_contract, check_sql.CHECK_TABLE_CONTRACT_SQL),
    "check_keys": (q.check_keys, check_sql.CHECK_KEYS_SQL),
    "check_foreign_keys": (q.check_foreign_keys, check_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_domains": (q.check_domains, check_sql.CHECK_DOMAINS_SQL),
    "check_coordinates": (q.check_coordinates, check_sql.CHECK_COORDINATES_SQL),
    "check_routeless_stops": (q.check_routeless_stops, check_sql.CHECK_ROUTELESS_STOPS_SQL),
    "check_row_counts": (q.check_row_counts, check_sql.CHECK_ROW_COUNTS_SQL),
    "check_network": (q.check_network, check_sql.CHECK_NETWORK_SQL),
    "response_shapes": (q.response_shapes, response_sql.RESPONSE_SHAPES_SQL),
    "response_fields": (q.response_fields, response_sql.RESPONSE_FIELDS_SQL),
    "api_probe": (q.api_probe, response_sql.API_PROBE_SQL),
    "response_shape_summary": (q.response_shape_summary, response_sql.RESPONSE_SHAPE_SUMMARY_SQL),
    "stage_timing_summary": (q.stage_timing_summary, run_sql.STAGE_TIMING_SUMMARY_SQL),
    "compare_runs": (q.compare_runs, run_sql.COMPARE_RUNS_SQL),
    "clean_feed": (q.clean_feed, job_sql.CLEAN_FEED_SQL),
    "load_model_tables": (q.load_model_tables, job_sql.LOAD_MODEL_TABLES_SQL),
    "named_reports": (q.named_reports, job_sql.NAMED_REPORTS_SQL),
    "advanced_views": (q.advanced_views, job_sql.ADVANCED_VIEWS_SQL),
    "route_network_job": (q.route_network_job, job_sql.ROUTE_NETWORK_JOB_SQL),
    "bipartite_network_job": (q.bipartite_network_job, job_sql.BIPARTITE_NETWORK_JOB_SQL),
    "end_to_end_refresh": (q.end_to_end_refresh, job_sql.END_TO_END_REFRESH_SQL),
}

# Queries whose row order is part of the result (their SQL orders by a total order).
ORDERED = {
    "route_stop_counts", "stops_with_more_than_five_routes", "duplicate_stop_names", "data_quality_summary",
    "quality_issue_types", "top_10_routes", "top_10_stops", "route_options", "transfer_hubs", "top_transfer_hubs",
    "top_hubs", "top_route_pairs", "stop_degree_distribution", "invalid_coordinate_list", "unlocatable_stops",
    "routes_for_stop", "stops_for_route", "common_stops", "shared_routes_for_route", "quality_issues_by_type",
    "rejected_row_issues", "search_hubs_by_name", "search_hubs_by_id", "network_top_routes", "route_connections",
    "isolated_stops", "route_metrics", "connected_components",
}

_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_over(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    plan, sql = CASES[name]
    df = plan(spark, folder)
    got = df.collect()
    res = _duck(folder).execute(sql)
    want = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert as_bag(got) == as_bag(want)
    if name in ORDERED:
        assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in want]
