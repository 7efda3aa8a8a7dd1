"""Master snapshots from CSV: every character comes back, and malformed records fail or are rescued."""

import csv

import pytest
from pyspark.sql import functions as F

from tillflow.plans.medallion import Medallion
from tillflow.sources import master_files as M


def write(folder, snapshot, rows, header=None):
    with open(M.snapshot_path(str(folder), snapshot), "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header or M.SNAPSHOTS[snapshot][1])
        out.writerows(rows)


@pytest.fixture
def snapshots(tmp_path):
    """Made-up records with everything that a careless reader spoils."""
    fields = ["  padded ", 'a "quoted" one', "comma, and", "line\nbreak", "cr\rlf\r\n", "back\\slash\\", '"', "ÄÖ 中😀 ", "'", "#x", "\\N", "null", "-"]
    records = {}
    for name, (_, columns, _) in M.SNAPSHOTS.items():
        records[name] = [[f"{name}-1"] + (fields * 2)[:len(columns) - 1], ["  "] + [""] * (len(columns) - 1)]
        records[name] += [[f"{name}-{k}"] + fields[k:][:len(columns) - 1] + ["x"] * max(0, len(columns) - 1 - len(fields[k:])) for k in range(2, 13)]
        records[name].append(records[name][0])  # a repeated record stays repeated
        write(tmp_path, name, records[name])
    return tmp_path, records


def test_every_character_comes_back(spark, snapshots):
    folder, records = snapshots
    found = M.master_records(spark, str(folder)).collect()
    for name, rows in records.items():
        own = [r for r in found if r.snapshot == name]
        assert sorted(map(str, (r.fields for r in own))) == sorted(str([v or None for v in row]) for row in rows)
        assert all(r.record_id == r.fields[0] and r._rescued_data is None and r._source_file_name == f"{name}.csv" for r in own)


def test_a_malformed_store_file_fails_the_load(spark, snapshots):
    folder, records = snapshots
    for spoilt in (["ST1", "too", "few"], records["stores"][0] + ["one more"]):
        write(folder, "stores", [records["stores"][2], spoilt])
        with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
            M.read_snapshot(spark, str(folder), "stores").collect()
        with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
            M.read_snapshot(spark, str(folder), "stores").count()
    write(folder, "stores", records["stores"], header=["another", *M.SNAPSHOTS["stores"][1][1:]])
    with pytest.raises(Exception, match="header"):
        M.read_snapshot(spark, str(folder), "stores").collect()


def test_other_records_that_do_not_fit_are_rescued(spark, snapshots, data_dir):
    folder, _ = snapshots
    write(folder, "customers", [["C1", "30", "M", "true", "L1"], ["C2", "40", "F", "true", "L2", "left over"], ["C3", "50"]])
    rows = {r.customer_id: r for r in M.read_snapshot(spark, str(folder), "customers").collect()}
    assert rows["C1"]._rescued_data is None and "left over" in rows["C2"]._rescued_data and rows["C3"]._rescued_data.strip() == "C3,50"
    refresh = Medallion(spark, f"{data_dir}/sf0.001", csv_masters=str(folder))
    assert {r.customer_id: r.status for r in refresh.bronze_customers.collect()} == {"C1": "ACCEPTED", "C2": "QUARANTINED", "C3": "QUARANTINED"}


def test_refresh_reads_stores_from_csv(spark, tmp_path, data_dir):
    landed = Medallion(spark, f"{data_dir}/sf0.001")
    for name, (table, columns, _) in M.SNAPSHOTS.items():
        write(tmp_path, name, [[v or "" for v in r] for r in landed.raw.read(table).select(*columns).collect()])
    from_csv = Medallion(spark, f"{data_dir}/sf0.001", csv_masters=str(tmp_path))
    columns = [c for c in landed.stores.columns if not c.startswith("_")]
    assert from_csv.stores.select(columns).exceptAll(landed.stores.select(columns)).count() == 0 < from_csv.stores.filter(F.col("store_id").isNotNull()).count()
