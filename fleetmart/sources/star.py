"""Star schema behind all summaries and most KPIs: three event facts and the aircraft dimension."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame

from fleetmart.functions import dates
from fleetmart.model import dimensions, facts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import Source
from fleetmart.sources.months import MonthFilter, filter_by_months
from fleetmart.sources.warehouse import Snapshot

AIRCRAFT = "dim_aircraft"
# Maps each fact to its source table and transformation.
FACTS = {
    "flight": ("flights", facts.detailed_flight_fact),
    "logbook": ("logbook_orders", facts.logbook_fact),
    "maintenance": ("maintenance_events", facts.maintenance_fact),
}
FACT_TABLES = {fact: f"fact_{fact}" for fact in FACTS}

Reader = Callable[[MonthFilter], DataFrame]


@dataclass(frozen=True)
class Star:
    """Common interface to facts, whether derived from source tables or already materialized."""

    aircraft: Callable[[], DataFrame]
    readers: Mapping[str, Reader]

    @classmethod
    def of(cls, extracts: Extracts) -> "Star":
        """Use materialized facts if ``extracts`` is a warehouse that has them, else derive them."""
        is_loaded = all(table in extracts.stored for table in FACT_TABLES.values())
        return cls.stored(extracts.stored) if is_loaded else cls.derived(extracts)

    @classmethod
    def stored(
        cls, snapshot: Snapshot, fact_tables: Mapping[str, str] = FACT_TABLES
    ) -> "Star":
        """Build a star schema from materialized facts. Month filters prune partitions."""
        readers = {
            fact: partial(snapshot.read, table) for fact, table in fact_tables.items()
        }
        return cls(partial(snapshot.read, AIRCRAFT), readers)

    @classmethod
    def derived(cls, source: Source) -> "Star":
        """Derive facts from source tables, including rows for aircraft not in the dimension."""

        def derive_fact(fact: str, months: MonthFilter) -> DataFrame:
            table, transform = FACTS[fact]
            return filter_by_months(
                transform(source.read(table)), dates.time_id_to_month_id(), months
            )

        read_aircraft = cache(
            lambda: dimensions.aircraft_dimension(source.read("aircraft_lookup"))
        )
        return cls(read_aircraft, {fact: partial(derive_fact, fact) for fact in FACTS})

    def fact(self, name: str, months: MonthFilter = None) -> DataFrame:
        """Read the named fact for the given months."""
        return self.readers[name](months)

    def with_flights(self, read_flights: Reader) -> "Star":
        """Return a copy whose flight fact is derived from ``read_flights``."""

        def read_flight_fact(months: MonthFilter) -> DataFrame:
            fact_df = facts.detailed_flight_fact(read_flights(months))
            return filter_by_months(fact_df, dates.time_id_to_month_id(), months)

        return replace(self, readers={**self.readers, "flight": read_flight_fact})
