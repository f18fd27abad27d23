"""Ad-hoc SQL over the model: its tables registered as temporary views and parameterised queries.

Parameters are bound by Spark (named markers such as `:route`), never spliced into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlens.plans.model import StopModel

MODEL_VIEWS = ("stops", "routes", "stop_routes", "data_quality_issues", "rejected_rows")


def register_model(model: StopModel, prefix: str = "") -> list[str]:
    """Register (or replace) the model tables as temporary views `<prefix><table>`; return the view names."""
    names = []
    for table in MODEL_VIEWS:
        df = getattr(model, table)
        if df is not None:
            df.createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
    return names


def run_sql(model: StopModel, query: str, **params) -> DataFrame:
    """Run `query` over the registered model tables with named parameters bound by Spark."""
    register_model(model)
    return model.stops.sparkSession.sql(query, args=params or None)
