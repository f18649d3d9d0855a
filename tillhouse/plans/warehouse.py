"""Warehouse orchestration: set up storage, then process landing files through bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import ENTITIES, Entity
from tillhouse.model.rules import OnBreach
from tillhouse.model.star import GOLD_TABLES, GoldTable, StarSchema
from tillhouse.operators.refining import INGEST_COLUMNS
from tillhouse.operators.stacking import union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.catalog import database_names, register_tables
from tillhouse.plans.gold import Gold, PublishedStar
from tillhouse.sources.exports import BronzeExport
from tillhouse.sources.formats import file_format
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SchemaPolicy
from tillhouse.sources.tables import Tables
from tillhouse.storage.locations import Journal, Location
from tillhouse.storage.versions import StoredTable
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.silver import SilverTable

LAYERS = ("landing", "bronze", "silver", "gold")
_SETTINGS_FOLDER = "_warehouse"


@dataclass(frozen=True)
class Settings:
    """Configuration that is fixed when a warehouse is created.

    `locations` overrides the path of any of the `LAYERS`, which defaults to `<root>/<layer>`.
    Types of new source columns are inferred from their first values, or left as strings if
    `infer_types` is false. `reader_options` maps an entity name to options for parsing its files.
    """

    locations: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = True
    reader_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        entity_names = [entity.name for entity in ENTITIES]
        for overrides, allowed_keys in (
            (self.locations, LAYERS),
            (self.reader_options, entity_names),
        ):
            if unknown_keys := sorted(overrides.keys() - allowed_keys):
                raise ValueError(
                    f"Expected one of {', '.join(allowed_keys)}, not {', '.join(unknown_keys)}"
                )
        for entity in ENTITIES:
            file_format(entity, self.reader_options.get(entity.name))


class Warehouse(Tables):
    """The twelve warehouse tables and the pipeline that updates them. Opening a warehouse performs no writes."""

    def __init__(self, spark: SparkSession, root: object):
        super().__init__(spark)
        self.root = Location(spark, root)
        self._journal = Journal(self.root / _SETTINGS_FOLDER)
        self.generation, stored_settings = self._journal.latest()
        if not stored_settings:
            raise FileNotFoundError(f"No warehouse has been set up at {root}")
        self.settings = Settings(**stored_settings)
        self.landing = LandingZone(self.location("landing"))
        self.gold = Gold(self.location("gold"))
        self._registrations = Journal(self.root / "_registrations")

    @classmethod
    def set_up(
        cls, spark: SparkSession, root: object, settings: Settings | None = None
    ) -> Warehouse:
        """Open a warehouse, creating any missing storage. An existing warehouse keeps its settings."""
        journal = Journal(Location(spark, root) / _SETTINGS_FOLDER)
        generation, _ = journal.latest()
        if not generation:
            journal.add(1, asdict(settings or Settings()))
        warehouse = cls(spark, root)
        if settings not in (None, warehouse.settings):
            raise ValueError(
                f"The warehouse at {root} has been set up with {warehouse.settings}"
            )
        warehouse._create_tables()
        return warehouse

    def location(self, layer: str) -> Location:
        """Return the storage location of one of the `LAYERS`."""
        return Location(
            self.spark, self.settings.locations.get(layer, self.root / layer)
        )

    def bronze_table(self, entity: Entity) -> BronzeTable:
        folder = (
            self.location("bronze")
            / f"generation-{self.generation}"
            / entity.bronze_name
        )
        policy = SchemaPolicy(infer_types=self.settings.infer_types)
        return BronzeTable(
            entity,
            self.landing,
            folder,
            policy,
            self.settings.reader_options.get(entity.name),
        )

    def silver_table(self, entity: Entity) -> SilverTable:
        return SilverTable(
            entity,
            self.location("silver") / f"generation-{self.generation}" / entity.name,
        )

    def import_history(self, history: Tables) -> None:
        """Backfill bronze with rows ingested by a previous system. Call this before the first update."""

        def backfill_entity(entity: Entity) -> None:
            self.bronze_table(entity).import_history(history.bronze(entity))

        parallel_map(self.spark, backfill_entity, ENTITIES)

    def update(self, on_breach: OnBreach = OnBreach.STOP) -> None:
        """Ingest new landing files into bronze and silver, then refresh gold.

        The four entities run in parallel. If a fail rule stops any entity or the gold refresh,
        readers still see the last published version. A run with no new files is a no-op. If the
        warehouse is registered, its catalog entries are also updated.
        """

        def update_entity(entity: Entity) -> None:
            bronze = self.bronze_table(entity)
            bronze.update()
            self.silver_table(entity).update(bronze.rows.stream(), on_breach)

        parallel_map(self.spark, update_entity, ENTITIES)
        refresh = self.gold.stage_changes(
            {entity: self.silver_table(entity).rows for entity in ENTITIES}
        )
        self.gold.publish(refresh, on_breach)
        for databases in self._registrations.latest()[1].get("databases", []):
            register_tables(self.root / "catalog", self.snapshot(), databases)

    def register(self, databases: Mapping[str, str] | None = None) -> None:
        """Register the twelve tables in the catalog, one database per layer, and sync them after every update."""
        databases = dict(databases or database_names())
        register_tables(self.root / "catalog", self.snapshot(), databases)
        entry_number, entry = self._registrations.latest()
        if databases not in entry.get("databases", []):
            self._registrations.add(
                entry_number + 1,
                {"databases": [*entry.get("databases", []), databases]},
            )

    def reset(self) -> None:
        """Reset all rows, file tracking and deduplication state, so the next update rebuilds from the landing zone.

        Use this to reprocess ingested files that were overwritten with corrections. Nothing is deleted:
        bronze and silver start empty in new folders, and gold stays readable until it is replaced.
        Imported history is not carried over and must be imported again if it is still needed.
        """
        self._journal.add(self.generation + 1, asdict(self.settings))
        self.generation += 1
        self._create_tables()

    def bronze(self, entity: Entity) -> DataFrame:
        return (
            self.bronze_table(entity)
            .rows.read()
            .select(*entity.columns, *INGEST_COLUMNS)
        )

    def bronze_stream(self, entity: Entity) -> DataFrame:
        return (
            self.bronze_table(entity)
            .rows.stream()
            .select(*entity.columns, *INGEST_COLUMNS)
        )

    def candidates(self, entity: Entity) -> DataFrame:
        return (
            self.silver_table(entity)
            .arrivals.table.read()
            .select(*entity.columns, *INGEST_COLUMNS)
        )

    def star(self) -> PublishedStar:
        return self.gold.star()

    def snapshot(self) -> dict[tuple[str, str], StoredTable]:
        """Return a snapshot of the twelve tables, keyed by (layer, name). Later updates do not affect it."""
        published = self.gold.store.current().tables
        return {
            **{
                ("bronze", entity.bronze_name): self.bronze_table(
                    entity
                ).rows.snapshot()
                for entity in ENTITIES
            },
            **{
                ("silver", entity.name): self.silver_table(entity).rows.snapshot()
                for entity in ENTITIES
            },
            **{
                ("gold", table.name): published[table.name]
                for table in GOLD_TABLES
                if table.name in published
            },
        }

    def quarantine(self, table: Entity | GoldTable) -> DataFrame:
        """Return the rows rejected from a silver or gold table by fail and drop rules, with their `broken_rules`."""
        return (
            self.silver_table(table).quarantine.read()
            if isinstance(table, Entity)
            else self.gold.quarantine(table)
        )

    def rule_counts(self) -> DataFrame:
        """Return checked and failed row counts per table, rule and run."""
        metrics_tables = [
            *(self.silver_table(entity).metrics for entity in ENTITIES),
            self.gold.metrics,
        ]
        metrics_df = union_all(
            table.read().drop("load_day") for table in metrics_tables
        )
        by_run = metrics_df.groupBy("table_name", "run_id", "rule_name", "severity")
        return by_run.agg(
            F.sum("checked").alias("checked"), F.sum("failed").alias("failed")
        )

    def _create_tables(self) -> None:
        def create_entity_tables(entity: Entity) -> None:
            bronze = self.bronze_table(entity).set_up()
            self.silver_table(entity).set_up(bronze.rows.read([]))

        self.landing.set_up()
        self.gold.set_up()
        parallel_map(self.spark, create_entity_tables, ENTITIES)


def open_tables(spark: SparkSession, path: object) -> Tables:
    """Open the tables at a path, which can be a warehouse root or a bronze export."""
    is_warehouse = (Location(spark, path) / _SETTINGS_FOLDER).exists()
    return Warehouse(spark, path) if is_warehouse else BronzeExport(spark, path)


def open_star(spark: SparkSession, path: object) -> StarSchema:
    """Return the star schema for reporting, read from a warehouse's published gold or derived from a bronze export."""
    return open_tables(spark, path).star()
