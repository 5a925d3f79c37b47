import os

from spendlens.operators import conform
from spendlens.operators.rollup import prescriber_year_features
from spendlens.plans import queries
from spendlens.streaming import landing
from tests.rows import feed_df

ROWS = [
    (2022, {}),
    (2022, {}),
    (2022, {"tot_drug_cst": "12.00", "gnrc_name": "Hep B Vacc"}),
    (2023, {"prscrbr_npi": "1234567891", "brnd_name": "x"}),
    (2023, {"prscrbr_npi": "bad"}),
    (2023, {"prscrbr_state_abrvtn": "ri"}),
]
LATE = [(2022, {}), (2023, {"prscrbr_npi": "1234567892"})]


def _write_files(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        feed_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _stream(spark, folder):
    schema = feed_df(spark, ROWS).schema
    return landing.read_feed_stream(spark, folder + "/*", schema, files_per_batch=1)


def test_silver_and_totals_survive_restart_and_late_copies(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write_files(spark, src, [ROWS[:3], ROWS[3:]])
    silver_out, totals_out = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "changes")
    bronze_out = os.path.join(scratch_dir, "bronze")
    for _ in range(2):
        landing.drain(landing.start_silver(_stream(spark, src), silver_out, os.path.join(scratch_dir, "ck_s")))
        landing.drain(landing.start_totals(_stream(spark, src), totals_out, os.path.join(scratch_dir, "ck_t")))
        landing.drain(landing.start_bronze(_stream(spark, src), bronze_out, os.path.join(scratch_dir, "ck_b"), ["OR"]))
    # A later delivery repeating an earlier row exactly: it must still be dropped.
    _write_files(spark, src, [LATE], first=2)
    late_src = src
    landing.drain(landing.start_silver(_stream(spark, late_src), silver_out, os.path.join(scratch_dir, "ck_s")))
    landing.drain(landing.start_totals(_stream(spark, late_src), totals_out, os.path.join(scratch_dir, "ck_t")))
    landing.drain(landing.start_bronze(_stream(spark, late_src), bronze_out, os.path.join(scratch_dir, "ck_b"), ["OR"]))

    everything = feed_df(spark, ROWS + LATE)
    batch_silver = conform.silver_from_typed(conform.typed_with_period(everything))
    streamed = spark.read.parquet(silver_out).select(*batch_silver.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch_silver.collect()))

    cols = ["npi", "year", "total_claims", "total_cost", "brand_claims", "brand_cost", "distinct_drugs"]
    gold = prescriber_year_features(batch_silver).select(*cols)
    totals = landing.current_totals(spark, totals_out).select(*cols)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, gold.collect()))

    bronze = spark.read.parquet(bronze_out)
    assert bronze.count() == conform.filter_states(everything, ["OR"]).count() == 7


def test_a_table_of_several_files_is_streamed_whole(spark, scratch_dir):
    rows = [(2021 + i % 3, {"tot_clms": str(i + 1)}) for i in range(30)]
    feed_df(spark, rows).repartition(3).write.parquet(os.path.join(scratch_dir, "rx_drug_rows.parquet"))
    stored = {r["year"]: r["rows"] for r in queries.stream_ingest_bronze(spark, scratch_dir).collect()}
    assert stored == {2021: 10, 2022: 10, 2023: 10}
    assert queries.stream_silver_append(spark, scratch_dir).count() == 30
    totals = queries.stream_gold_totals(spark, scratch_dir).collect()
    assert sum(r["total_claims"] for r in totals) == sum(range(1, 31))


def test_streamed_rows_are_cleaned_once(spark, scratch_dir):
    """The test for validity stays behind the shuffle, so that it does not repeat the cleaning."""
    src = os.path.join(scratch_dir, "in")
    _write_files(spark, src, [ROWS])
    query = landing.start_silver(_stream(spark, src), os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck"))
    landing.drain(query)
    plan = query._jsq.explainInternal(False)
    assert " Filter " in plan and " Filter " not in plan[plan.index("StreamingDeduplicate"):]
