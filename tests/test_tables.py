import pytest
from pyspark.errors import AnalysisException

from spendlens.sources.tables import PartitionMismatch, TableStore, in_partition

SCHEMA = "k string, v int, year int"


def _rows(store, spark):
    return sorted(tuple(r) for r in store.read(spark, "t", SCHEMA).select("k", "v", "year").collect())


def test_replace_one_year_leaves_others(spark, scratch_dir):
    store = TableStore(scratch_dir)
    store.replace_partition(spark.createDataFrame([("a", 1, 2021), ("b", 2, 2021)], SCHEMA), "t", "year", 2021)
    store.replace_partition(spark.createDataFrame([("c", 3, 2022)], SCHEMA), "t", "year", 2022)
    store.replace_partition(spark.createDataFrame([("d", 4, 2022)], SCHEMA), "t", "year", 2022)
    assert _rows(store, spark) == [("a", 1, 2021), ("b", 2, 2021), ("d", 4, 2022)]
    store.replace_partition(spark.createDataFrame([], SCHEMA), "t", "year", 2022)
    assert _rows(store, spark) == [("a", 1, 2021), ("b", 2, 2021)]


def test_wrong_year_is_rejected_before_writing(spark, scratch_dir):
    store = TableStore(scratch_dir)
    store.replace_partition(spark.createDataFrame([("a", 1, 2021)], SCHEMA), "t", "year", 2021)
    bad = spark.createDataFrame([("x", 9, 2021), ("y", 9, 2023)], SCHEMA)
    with pytest.raises(PartitionMismatch):
        store.replace_partition(bad, "t", "year", 2021)
    assert _rows(store, spark) == [("a", 1, 2021)]


@pytest.mark.parametrize("stray", [2023, None])
def test_wrong_year_fails_the_write_of_counted_rows(spark, scratch_dir, stray):
    store = TableStore(scratch_dir)
    store.replace_partition(spark.createDataFrame([("a", 1, 2021)], SCHEMA), "t", "year", 2021)
    with pytest.raises(PartitionMismatch):
        store.replace_partition(spark.createDataFrame([("x", 9, 2021), ("y", 9, stray)], SCHEMA), "t", "year", 2021, empty=False)
    assert _rows(store, spark) == [("a", 1, 2021)]


def test_rows_of_one_partition_need_no_sort(spark):
    """Spark leaves out the sort before a partitioned write only where the partition column is a constant."""
    rows = in_partition(spark.createDataFrame([("a", 1, 2021)], SCHEMA), "year", 2021, "stray row")
    assert "2021 AS year#" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in rows.collect()] == [("a", 1, 2021)]


def test_missing_table_is_created_and_reads_empty_before(spark, scratch_dir):
    store = TableStore(scratch_dir)
    assert store.read(spark, "t", SCHEMA).count() == 0
    store.replace_partition(spark.createDataFrame([("a", 1, 2024)], SCHEMA), "t", "year", 2024)
    assert store.scan_partition(spark, "t", "year", 2024, SCHEMA).count() == 1
    assert store.scan_partition(spark, "t", "year", 2023, SCHEMA).count() == 0


def test_scan_prunes_partitions(spark, scratch_dir):
    store = TableStore(scratch_dir)
    store.replace_partition(spark.createDataFrame([("a", 1, 2021)], SCHEMA), "t", "year", 2021)
    plan = store.scan_partition(spark, "t", "year", 2021, SCHEMA)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_scan_does_not_list_other_years(spark, scratch_dir):
    """They may be replaced at the same time."""
    store = TableStore(scratch_dir)
    for year in (2021, 2022):
        store.replace_partition(spark.createDataFrame([("a", 1, year)], SCHEMA), "t", "year", year)
    scan = store.scan_partition(spark, "t", "year", 2021, SCHEMA)
    assert [tuple(r) for r in scan.collect()] == [("a", 1, 2021)]
    assert scan.inputFiles() and all("/year=2021/" in f for f in scan.inputFiles())


def test_overwrite_replaces_schema_and_append_adds(spark, scratch_dir):
    store = TableStore(scratch_dir)
    store.overwrite(spark.createDataFrame([(1,)], "old int"), "w")
    store.overwrite(spark.createDataFrame([("x", "y")], "a string, b string"), "w")
    back = store.read(spark, "w")
    assert back.columns == ["a", "b"] and back.count() == 1
    store.append(spark.createDataFrame([("z", "q")], "a string, b string"), "w", single_file=True)
    assert store.read(spark, "w").count() == 2


def test_a_required_table_must_exist(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        TableStore(scratch_dir).read(spark, "t", SCHEMA, required=True)
