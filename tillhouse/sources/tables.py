"""The interface that jobs use to read warehouse layers, whether stored or derived from an export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import Entity
from tillhouse.model.star import StarSchema
from tillhouse.operators.expectations import is_accepted


class Tables(ABC):
    """Bronze, silver and gold tables with their declared schemas. Bronze and silver include lineage columns."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def bronze(self, entity: Entity) -> DataFrame:
        """Return all ingested rows for the entity."""

    @abstractmethod
    def bronze_stream(self, entity: Entity) -> DataFrame:
        """Return the entity's bronze rows as a streaming DataFrame."""

    @abstractmethod
    def candidates(self, entity: Entity) -> DataFrame:
        """Return the earliest ingested record for each key, cleaned but not yet validated."""

    def silver(self, entity: Entity) -> DataFrame:
        """Return the candidates accepted by the entity's data quality rules."""
        return self.candidates(entity).filter(is_accepted(entity.rules))

    def last_load_day(self, entity: Entity) -> date | None:
        """Return the latest load date. Unlike the latest order date, it is unaffected by data entry errors."""
        return self.bronze(entity).agg(F.max(load_day())).first()[0]

    @abstractmethod
    def star(self) -> StarSchema:
        """Return a consistent snapshot of the gold tables."""
