"""Tests for reading source CSV files and upserting them into the aircraft dimension."""

from pathlib import Path

import pytest

from fleetmart import Warehouse
from fleetmart.plans.fleet.files import (
    load_aircraft_from_files,
    read_aircraft_lookup,
    read_manufacturer_masters,
)
from fleetmart.plans.fleet.master_data import (
    enrich_from_masters,
    upsert_aircraft_dimension,
)
from fleetmart.plans.loading.ingest import ingest_aircraft_lookup
from tests.rows import sorted_rows, make_aircraft_rows, write_source_tables

# Synthetic test data with deliberately malformed lines.
FILES = {
    "a&b 1+1/lessor_lookup.csv": [
        "AIRCRAFTREGISTRATION,MODEL,MANUFACTURER",
        " XY-AAA , 0429 ,Brindaal",
        "",
        'XY-BBB,"Émerillon,',
        "XY-CCC,Swift",
        ",Swift,Brindaal",
    ],
    "registry_lookup.csv": [
        "a,b,c,d",
        "XY-DDD,MSN 1,Swift,Corvessa",
        "XY-EEE,1,2,3,remark",
    ],
    "wide_lookup.csv": ["a,b,c,d,e", "XY-FFF,Swift,Corvessa"],
    "a&b 1+1/aircraft_brindaal_master.csv.csv": [
        "serial,model",
        "MSN 1,0429",
        "MSN 2,",
        "MSN 3",
    ],
    "notes.txt": ["a,b,c", "XY-GGG,Swift,Corvessa"],
}


@pytest.fixture
def deliveries(tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return str(tmp_path / "deliveries")


def test_both_lookup_layouts_are_normalized_to_one_schema(spark, deliveries, output):
    assert sorted_rows(read_aircraft_lookup(spark, deliveries, output)) == [
        ("a&b 1+1/lessor_lookup.csv", "XY-AAA", None, "0429", "Brindaal"),
        ("a&b 1+1/lessor_lookup.csv", "XY-BBB", None, '"Émerillon', None),
        ("registry_lookup.csv", "XY-DDD", "MSN 1", "Swift", "Corvessa"),
    ]
    quarantined_df = Warehouse(spark, output).read_quarantined("lookup_lines")
    assert sorted_rows(quarantined_df, "reject_reason", "file_name", "line_text") == [
        ("bad_header", "wide_lookup.csv", "XY-FFF,Swift,Corvessa"),
        ("bad_header", "wide_lookup.csv", "a,b,c,d,e"),
        ("missing_value", "a&b 1+1/lessor_lookup.csv", ",Swift,Brindaal"),
        ("wrong_width", "a&b 1+1/lessor_lookup.csv", "XY-CCC,Swift"),
        ("wrong_width", "registry_lookup.csv", "XY-EEE,1,2,3,remark"),
    ]


def test_manufacturer_is_parsed_from_master_file_name(spark, deliveries, output):
    masters_df = read_manufacturer_masters(spark, deliveries, output)
    assert sorted_rows(masters_df) == [
        ("a&b 1+1/aircraft_brindaal_master.csv.csv", "Brindaal", "MSN 1", "0429")
    ]
    quarantined_df = Warehouse(spark, output).read_quarantined("master_lines")
    assert sorted_rows(quarantined_df, "line_text") == [("MSN 2,",), ("MSN 3",)]


def test_file_with_unexpected_line_endings_is_quarantined(spark, tmp_path, output):
    (tmp_path / "lessor_lookup.csv").write_bytes(b"a,b,c\nXY-AAA,Swift,Brindaal\n")
    assert read_aircraft_lookup(spark, str(tmp_path), output).count() == 0
    quarantined_df = Warehouse(spark, output).read_quarantined("lookup_lines")
    assert sorted_rows(quarantined_df, "reject_reason") == [("bad_line_ends",)]


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    lines = ["a,b,c", *[f"XY-{number},Swift,Brindaal" for number in range(400)]]
    (tmp_path / "lessor_lookup.csv").write_bytes("\r\n".join(lines).encode())

    lookup_df = read_aircraft_lookup(session, str(tmp_path))

    assert sorted_rows(lookup_df, "aircraft_registration") == sorted_rows(
        [(f"XY-{number}",) for number in range(400)]
    )


def test_aircraft_dimension_upsert_is_idempotent(spark, awkward, output):
    first = sorted_rows(upsert_aircraft_dimension(spark, awkward, output))
    second = sorted_rows(upsert_aircraft_dimension(spark, awkward, output))

    assert {row[-1] for row in first} == {"inserted", "updated", "unchanged"}
    assert second == [(*row[:-1], "unchanged") for row in first]
    assert Warehouse(spark, output).read_quarantined("delivered_aircraft").count() > 0


def test_incremental_csv_load_into_dimension_matches_full_load(
    spark, deliveries, output
):
    def write_csv(name, *lines):
        Path(deliveries, name).write_bytes("\r\n".join(lines).encode())

    write_csv("x_lookup.csv", "a,b,c,d", "XY-HHH,MSN 1,,")
    assert sorted_rows(load_aircraft_from_files(spark, deliveries, output)) == [
        ("XY-AAA", None, "0429", "Brindaal", False, "loaded"),
        ("XY-BBB", None, '"Émerillon', None, False, "rejected"),
        ("XY-DDD", "MSN 1", "0429", "Brindaal", True, "loaded"),
        ("XY-HHH", "MSN 1", "0429", "Brindaal", True, "loaded"),
    ]
    write_csv("aircraft_corvessa_master.csv.csv", "serial,model", "MSN 1,Kite")
    write_csv("z_lookup.csv", "a,b,c", "XY-BBB,,Corvessa")

    incremental_rows = sorted_rows(load_aircraft_from_files(spark, deliveries, output))

    assert incremental_rows == sorted_rows(load_aircraft_from_files(spark, deliveries))
    assert [row[-1] for row in incremental_rows] == [
        "loaded",
        "loaded",
        "loaded",
        "rejected",
    ]


def test_ingested_csv_files_feed_downstream_master_data_jobs(
    spark, deliveries, tmp_path, output
):
    source = write_source_tables(
        tmp_path / "raw", aircraft_lookup=make_aircraft_rows(("XY-OLD", "Swift"))
    )
    ingest_aircraft_lookup(spark, source, output)
    upsert_aircraft_dimension(spark, source, output)
    load_aircraft_from_files(spark, deliveries, output)

    assert sorted_rows(enrich_from_masters(spark, output), "master_model") == [
        ("0429",)
    ]
    registrations = sorted_rows(
        Warehouse(spark, output).read("merged_aircraft"), "aircraft_registration"
    )
    assert registrations == [("XY-AAA",), ("XY-DDD",), ("XY-OLD",)]
