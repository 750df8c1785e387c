"""Reconciliation of the manual aircraft lookup with lessor, registry and manufacturer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from fleetmart.functions.columns import any_of, first_matching_label, alias_columns
from fleetmart.model.dimensions import (
    AIRCRAFT_ATTRIBUTES,
    REGISTRATION,
    aircraft_dimension,
    clean_aircraft_lookup,
    get_latest_aircraft_records,
)
from fleetmart.operators.constraints import accepted
from fleetmart.operators.graph import connected_components
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.sets import union_all, union_distinct_keys
from fleetmart.operators.versions import merge_by_priority, get_latest_records
from fleetmart.session import cut_lineage
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.fleet_files import parse_lookups, parse_masters, parse_registry
from fleetmart.sources.warehouse import Transaction, Warehouse

MERGED_AIRCRAFT = "merged_aircraft"


def enrich_from_masters(spark: SparkSession, source: str) -> DataFrame:
    """Join the aircraft lookup to the manufacturer master files on serial number.

    ``match_status`` is ``missing``, ``ambiguous`` if the master files disagree with each other,
    ``conflict`` if they contradict the lookup, or ``matched``.
    """
    extracts = Extracts(spark, source)
    masters = aggregate_master_records(
        accepted(parse_masters(extracts.read("fleet_files")))
    )
    lookup_columns = {f"lookup_{name}": col(name) for name in AIRCRAFT_ATTRIBUTES}
    master_columns = {
        f"master_{name}": when(col("is_clear"), col(f"master.{name}"))
        for name in AIRCRAFT_ATTRIBUTES
    }
    status_conditions = {
        "missing": col("is_clear").isNull(),
        "ambiguous": ~col("is_clear"),
        "conflict": any_of(
            col(name) != col(f"master.{name}") for name in AIRCRAFT_ATTRIBUTES
        ),
        "matched": lit(True),
    }
    aircraft = get_latest_aircraft_records(extracts.read("aircraft_lookup"))
    return lookup_join(aircraft, masters, "serial_number", "left").select(
        REGISTRATION,
        "serial_number",
        *alias_columns(lookup_columns | master_columns),
        first_matching_label(status_conditions).alias("match_status"),
    )


def aggregate_master_records(master_lines: DataFrame) -> DataFrame:
    """Return a ``master`` struct per serial number, with ``is_clear`` true if all lines agree."""
    attribute_struct = struct(*AIRCRAFT_ATTRIBUTES)
    return master_lines.groupBy("serial_number").agg(
        F.min(attribute_struct).alias("master"),
        (F.min(attribute_struct) == F.max(attribute_struct)).alias("is_clear"),
    )


def upsert_aircraft_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert lookup files into the aircraft dimension and return each row's merge outcome.

    The first run seeds the dimension from the manual lookup. The latest complete line for each
    registration is used, incomplete lines are quarantined, and aircraft are never deleted.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    if MERGED_AIRCRAFT not in warehouse:
        with warehouse.update() as update:
            update.replace(
                MERGED_AIRCRAFT, aircraft_dimension(extracts.read("aircraft_lookup"))
            )
    before_df = warehouse.read(MERGED_AIRCRAFT)
    with warehouse.update() as update:
        merge_lookup_files(update, MERGED_AIRCRAFT, extracts.read("fleet_files"))
    return _add_merge_outcome(warehouse.read(MERGED_AIRCRAFT), before_df)


def merge_lookup_files(update: Transaction, dimension: str, lines: DataFrame) -> None:
    """Stage lookup file ``lines`` and upsert the complete ones into the ``dimension`` table."""
    columns = [REGISTRATION, *AIRCRAFT_ATTRIBUTES]
    update.replace("delivered_aircraft", parse_lookups(lines, required=columns))
    incoming_df = update.read("delivered_aircraft").select(*columns, "line_id")
    # Existing rows have no line_id, so any incoming row supersedes them.
    versions = union_all([update.read(dimension), incoming_df])
    update.replace(
        dimension,
        get_latest_records(versions, [REGISTRATION], ["line_id"]).select(columns),
    )


def integrate_aircraft_sources(spark: SparkSession, source: str) -> DataFrame:
    """Merge lookup, registry and lessor data, in that priority, into one row per registration."""
    extracts = Extracts(spark, source)
    file_records = accepted(parse_lookups(extracts.read("fleet_files")))
    lookup_records = get_latest_aircraft_records(extracts.read("aircraft_lookup"))
    sources = {
        "lookup": lookup_records.withColumnRenamed("line_no", "line_id"),
        "registry": file_records.filter(col("layout") == "registry"),
        "lessor": file_records.filter(col("layout") == "lessor"),
    }
    attributes = ["serial_number", *AIRCRAFT_ATTRIBUTES]
    records = merge_by_priority(sources, REGISTRATION, attributes, recency="line_id")
    return records.select(REGISTRATION, *attributes, "model_source", "source_count")


def airframe_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group registrations into connected components linked by shared serial numbers.

    Within a group, neither registration nor serial number uniquely identifies an airframe's history.
    """
    extracts = Extracts(spark, source)
    source_dfs = [
        clean_aircraft_lookup(extracts.read("aircraft_lookup")),
        accepted(parse_registry(extracts.read("fleet_files"))),
    ]
    pairs = cut_lineage(
        union_distinct_keys(source_dfs, [REGISTRATION, "serial_number"])
    )
    # Link each registration to the lowest one with the same serial to avoid generating all pairs.
    serials = (
        pairs.dropna()
        .groupBy("serial_number")
        .agg(F.min(REGISTRATION).alias("first_holder"))
    )
    joined_df = lookup_join(pairs, serials, "serial_number", "left")
    edges = (
        joined_df.select(REGISTRATION, "first_holder")
        .dropna()
        .toDF("source", "destination")
    )
    components = connected_components(edges).toDF(REGISTRATION, "group_id")
    members = (
        joined_df.groupBy(REGISTRATION)
        .agg(count_if(col(REGISTRATION) == col("first_holder")).alias("own_serials"))
        .join(components, REGISTRATION, "left")
        .withColumn("group_id", coalesce("group_id", REGISTRATION))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("registration_count"),
        F.sum("own_serials").alias("serial_count"),
    )
    return lookup_join(members, groups, "group_id").select(
        REGISTRATION, *groups.columns
    )


def _add_merge_outcome(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    attribute_struct = struct(*AIRCRAFT_ATTRIBUTES)
    previous_attributes = before_df.select(
        REGISTRATION, attribute_struct.alias("earlier")
    )
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != attribute_struct, "updated")
        .otherwise("unchanged")
    )
    joined_df = after_df.join(previous_attributes, REGISTRATION, "left")
    return joined_df.select(*after_df.columns, outcome.alias("outcome"))
