"""The stop/route model: the five tables every report, lookup and graph job reads."""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from transitlens.config import DEFAULT, FeedConfig
from transitlens.operators import cleaning
from transitlens.sources.tables import read_stop_feed, table_path, table_version


@dataclass
class StopModel:
    """The raw feed, its parsed rows and the model tables derived from them (all lazy DataFrames)."""

    feed: DataFrame
    parsed: DataFrame
    stops: DataFrame
    stop_routes: DataFrame
    routes: DataFrame
    data_quality_issues: DataFrame
    rejected_rows: DataFrame
    derived: dict = field(default_factory=dict)
    is_persisted: bool = False

    def memo(self, name: str, build):
        """A derived frame built once per model (for example route pair counts shared by several reports)."""
        if name not in self.derived:
            self.derived[name] = build()
        return self.derived[name]

    @classmethod
    def from_feed(cls, feed: DataFrame, cfg: FeedConfig = DEFAULT) -> "StopModel":
        parsed = cleaning.parse_feed(feed, cfg)
        bridge = cleaning.stop_routes(parsed)
        return cls(
            feed=feed,
            parsed=parsed,
            stops=cleaning.clean_stops(parsed, cfg),
            stop_routes=bridge,
            routes=cleaning.routes(bridge),
            data_quality_issues=cleaning.data_quality_issues(parsed),
            rejected_rows=cleaning.rejected_rows(parsed),
        )

    @classmethod
    def from_tables(cls, stops: DataFrame, stop_routes: DataFrame, routes: DataFrame | None = None,
                    data_quality_issues: DataFrame | None = None) -> "StopModel":
        """A model over already stored tables (no feed): reports and graph jobs need only these."""
        spark = stops.sparkSession
        from transitlens import schemas

        def empty(schema):
            return spark.createDataFrame([], schema)

        return cls(
            feed=None, parsed=None, stops=stops, stop_routes=stop_routes,
            routes=routes if routes is not None else cleaning.routes(stop_routes),
            data_quality_issues=data_quality_issues if data_quality_issues is not None
            else empty(schemas.DATA_QUALITY_ISSUES),
            rejected_rows=empty(schemas.REJECTED_ROWS),
        )

    def persisted(self) -> "StopModel":
        """The same model with its tables kept in memory and disk, for running many reports in one session.

        Cached blocks lost with an executor are recomputed from the feed, so this is safe under failures.
        """
        if self.is_persisted:
            return self
        level = StorageLevel.MEMORY_AND_DISK
        return StopModel(
            feed=self.feed,
            parsed=self.parsed.persist(level) if self.parsed is not None else None,
            stops=self.stops.persist(level),
            stop_routes=self.stop_routes.persist(level),
            routes=self.routes.persist(level),
            data_quality_issues=self.data_quality_issues.persist(level),
            rejected_rows=self.rejected_rows.persist(level),
            is_persisted=True,
        )

    def release(self) -> None:
        """Drop every cached table and derived result of this model."""
        derived = []
        for value in self.derived.values():
            derived.extend(value.values() if isinstance(value, dict) else [value])
        tables = [self.parsed, self.stops, self.stop_routes, self.routes, self.data_quality_issues, self.rejected_rows]
        for df in (tables if self.is_persisted else []) + derived:
            if isinstance(df, DataFrame):
                df.unpersist()
            elif hasattr(df, "release"):
                df.release()
        self.derived.clear()


_LOCK = threading.Lock()
_MODELS: dict[tuple[int, str, str], tuple[str, StopModel]] = {}


def model_for(spark: SparkSession, tables_dir: str) -> StopModel:
    """The persisted model of the stop_feed table in `tables_dir`, built once per session, folder and content.

    When the table's files have changed, also from outside Spark, the old model is released and built anew.
    """
    key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(tables_dir))
    with _LOCK:
        version = table_version(spark, table_path(tables_dir, "stop_feed"))
        known, model = _MODELS.get(key, (None, None))
        if known != version:
            if model is not None:
                model.release()
            model = StopModel.from_feed(read_stop_feed(spark, tables_dir)).persisted()
            _MODELS[key] = version, model
        return model


def forget_models() -> None:
    """Release every cached model."""
    with _LOCK:
        for _, model in _MODELS.values():
            model.release()
        _MODELS.clear()
