"""Build individual dimensions and facts from the extracts, without referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.model import dimensions, facts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Warehouse


def dim_aircraft(spark: SparkSession, source: str) -> DataFrame:
    """Build the aircraft dimension, flagging registrations with conflicting lookup rows."""
    return dimensions.audited_aircraft_dimension(
        Extracts(spark, source).read("aircraft_lookup")
    )


def dim_calendar(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the day and month dimensions of both warehouses for the dates the facts reference."""
    extracts = Extracts(spark, source)
    referenced_days = dimensions.day_dimension(
        facts.flight_fact(extracts.read("flights")),
        facts.logbook_fact(extracts.read("logbook_orders")),
        facts.maintenance_fact(extracts.read("maintenance_events")),
    )
    with Warehouse(spark, output).update() as update:
        update.replace("calendar", referenced_days)
        calendar = update.read("calendar")
        update.replace_all(
            {
                "dim_day": dimensions.event_days(calendar),
                "days": dimensions.aggregate_day_dimension(calendar),
                "months": dimensions.month_dimension(calendar),
            }
        )
    return calendar


def dim_people(spark: SparkSession, source: str) -> DataFrame:
    """Build the people dimension: each reporter's role and airport as of their latest report."""
    return dimensions.people_dimension(Extracts(spark, source).read("logbook_orders"))


def fact_flight(spark: SparkSession, source: str) -> DataFrame:
    """Build the flight fact: hours flown, delay and cancelled flag per flight."""
    return facts.flight_fact(Extracts(spark, source).read("flights"))


def fact_logbook(spark: SparkSession, source: str) -> DataFrame:
    """Build the logbook fact: aircraft, day, airport and reporter per report."""
    return facts.logbook_fact(Extracts(spark, source).read("logbook_orders"))


def fact_maintenance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the maintenance fact: days out of service per event and calendar day.

    Events without a valid period are written in full, with their reject reason, to the
    ``undated_events`` quarantine.
    """
    events = Extracts(spark, source).read("maintenance_events")
    with Warehouse(spark, output).update() as update:
        update.replace("undated_events", facts.undated_events(events))
    return facts.maintenance_fact(events)


def fact_aircraft_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Build the utilization fact: outage days, hours, cycles and delays per aircraft and day."""
    maintenance = facts.maintenance_fact(
        Extracts(spark, source).read("maintenance_events")
    )
    return facts.utilization_fact(fact_flight(spark, source), maintenance)


def fact_logbook_reporting(spark: SparkSession, source: str) -> DataFrame:
    """Build the reporting fact: reports per aircraft, month and person."""
    return facts.reporting_fact(fact_logbook(spark, source))
