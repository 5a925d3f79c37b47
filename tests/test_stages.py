import pytest
from pyspark.sql import functions as F

from spendlens.plans.stages import RAW_SCHEMA, Layout, Pipeline
from spendlens.sources.feed import feed_year
from spendlens.sources.tables import TableStore
from tests.rows import feed_df

FEED = [
    (2022, {}),
    (2022, {}),
    (2022, {"prscrbr_npi": "1234567891", "tot_clms": "n/a"}),
    (2023, {"prscrbr_npi": "1234567892"}),
    (2023, {"prscrbr_npi": "1234567892", "tot_drug_cst": "5"}),
    (2023, {"prscrbr_npi": "1234567893", "prscrbr_state_abrvtn": "CT"}),
]


def _pipe(spark, root, run_id=None):
    return Pipeline(spark, TableStore(root), Layout(), run_id=run_id)


def _source(spark):
    feed = feed_df(spark, FEED)
    return lambda year: feed_year(feed, year)


def _counts(df):
    return {r["year"]: r["count"] for r in df.groupBy("year").count().collect()}


def test_stages_end_to_end_and_reruns(spark, scratch_dir):
    pipe = _pipe(spark, scratch_dir)
    bronze = {r["year"]: r["rows"] for r in pipe.stage_bronze(_source(spark), [2022, 2023]).collect()}
    assert bronze == {2022: 3, 2023: 3}
    summary = {r["year"]: (r["bronze_rows"], r["silver_rows"]) for r in pipe.stage_silver([2022, 2023]).collect()}
    assert summary == {2022: (3, 1), 2023: (3, 3)}
    gold = pipe.stage_gold([2022, 2023])
    assert _counts(gold) == {2022: 1, 2023: 2}
    log = pipe.quality_log()
    assert log.count() == 32 and _counts(log) == {2022: 16, 2023: 16}

    before = sorted(map(tuple, pipe.silver().collect()))
    pipe.stage_silver([2023])
    pipe.stage_gold([2023])
    assert sorted(map(tuple, pipe.silver().collect())) == before
    assert pipe.quality_log().count() == 48
    runs = pipe.quality_log().where("year = 2023").select("checked_at").distinct().count()
    assert runs == 2

    pipe.store.overwrite(spark.createDataFrame([], RAW_SCHEMA), pipe.layout.bronze(2023))
    pipe.stage_silver([2023])
    pipe.stage_gold([2023])
    assert _counts(pipe.silver()) == {2022: 1}
    assert _counts(pipe.gold()) == {2022: 1}


def test_silver_year_is_stored_in_few_files(spark, scratch_dir):
    feed = feed_df(spark, [(2022, {"tot_clms": str(n)}) for n in range(20, 80)])
    pipe = _pipe(spark, scratch_dir)
    pipe.stage_bronze(lambda year: feed_year(feed, year), [2022])
    pipe.stage_silver([2022])
    assert pipe.silver().count() == 60
    assert len(pipe.silver().inputFiles()) == 1


def test_bronze_state_filter_is_exact(spark, scratch_dir):
    pipe = _pipe(spark, scratch_dir)
    rows = {r["year"]: r["rows"] for r in pipe.stage_bronze(_source(spark), [2022, 2023], ["CT"]).collect()}
    assert rows == {2022: 0, 2023: 1}


def test_resume_skips_finished_years(spark, scratch_dir):
    first = _pipe(spark, scratch_dir, run_id="r1")
    first.stage_bronze(_source(spark), [2022, 2023])
    first.stage_silver([2022])
    again = _pipe(spark, scratch_dir, run_id="r1")
    again.stage_bronze(_source(spark), [2022, 2023])
    again.stage_silver([2022, 2023])
    again.stage_gold([2022, 2023])
    assert _counts(again.quality_log()) == {2022: 16, 2023: 16}
    assert _counts(again.gold()) == {2022: 1, 2023: 2}


class StoppingStore(TableStore):
    """A store whose n-th write dies in its tasks."""

    def __init__(self, root, stop_at):
        super().__init__(root)
        self.left = stop_at

    def _dying(self, df):
        self.left -= 1
        if self.left:
            return df
        name = df.columns[0]
        stop = F.when(F.monotonically_increasing_id() >= 0, F.raise_error(F.lit("stopped here")))
        return df.withColumn(name, stop.otherwise(F.col(name)))

    def overwrite(self, df, name):
        super().overwrite(self._dying(df), name)

    def append(self, df, name, single_file=False):
        super().append(self._dying(df), name, single_file)

    def replace_partition(self, df, name, column, value, empty=None):
        super().replace_partition(self._dying(df), name, column, value, empty)


def _run_stages(pipe, source):
    pipe.stage_bronze(source, [2022, 2023])
    pipe.stage_silver([2022, 2023])
    pipe.stage_gold([2022, 2023])


def _contents(pipe):
    tables = [pipe.store.read(pipe.spark, pipe.layout.bronze(y), RAW_SCHEMA) for y in (2022, 2023)]
    log = pipe.quality_log().select("year", "stage", "check", "value").distinct()
    return [sorted(map(repr, t.collect())) for t in (*tables, pipe.silver(), pipe.gold(), log)]


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    pipe = _pipe(spark, str(tmp_path_factory.mktemp("whole")), run_id="whole")
    _run_stages(pipe, _source(spark))
    return _contents(pipe)


# Writes per year: bronze and its mark; silver, quality log and mark; gold and mark.
@pytest.mark.parametrize("stop_at", [3, 8, 9, 10, 13], ids=["bronze", "silver", "quality_log", "silver_mark", "gold"])
def test_a_stopped_run_ends_in_the_same_tables(spark, scratch_dir, uninterrupted, stop_at):
    stopping = Pipeline(spark, StoppingStore(scratch_dir, stop_at), Layout(), run_id="r1")
    with pytest.raises(Exception, match="stopped here"):
        _run_stages(stopping, _source(spark))
    again = _pipe(spark, scratch_dir, run_id="r1")
    _run_stages(again, _source(spark))
    assert _contents(again) == uninterrupted
    sets = again.quality_log().groupBy("year", "checked_at").count().collect()
    assert {r["count"] for r in sets} == {16}


def test_model_stage_records_runs(spark, scratch_dir):
    pipe = _pipe(spark, scratch_dir)
    pipe.stage_bronze(_source(spark), [2022, 2023])
    pipe.stage_silver([2022, 2023])
    pipe.stage_gold([2022, 2023])
    out = pipe.stage_model(2022, 2023, ["RI"]).collect()
    assert [r["model"] for r in out] == ["baseline", "logistic_regression", "gradient_boosted_trees"]
    assert {r["states"] for r in out} == {"RI"}
    log = pipe.run_log()
    names = {r["run_name"] for r in log.select("run_name").distinct().collect()}
    assert names == {"baseline_prior_year_brand_cost", "logistic_regression", "gradient_boosted_trees"}
    assert log.select("run_id").distinct().count() == 3
    assert log.where((F.col("kind") == "param") & (F.col("key") == "states")).select("value").distinct().first()[0] == "RI"


def test_stored_audit_equals_one_pass_audit(spark, scratch_dir):
    from spendlens.operators import conform, quality

    pipe = _pipe(spark, scratch_dir)
    pipe.stage_bronze(_source(spark), [2022, 2023])
    pipe.stage_silver([2022, 2023])
    stored = {(r["year"], r["stage"], r["check"]): r["value"] for r in pipe.quality_log().collect()}
    one_pass = quality.audit_both_stages(conform.typed_with_period(feed_df(spark, FEED)), [2022, 2023])
    assert stored == {(r["year"], r["stage"], r["check"]): r["value"] for r in one_pass.collect()}


def test_refresh_renews_only_changed_prescribers(spark, scratch_dir):
    """One prescriber stays as is (copies and letter case aside), one changes, one goes and one comes."""
    pipe = _pipe(spark, scratch_dir)
    named = lambda last, **other: {"prscrbr_npi": f"123456789{last}", **other}
    first = [(2022, named(i)) for i in (1, 2, 3)] + [(2023, named(1))]
    feed = feed_df(spark, first)
    pipe.stage_bronze(lambda year: feed_year(feed, year), [2022, 2023])
    pipe.stage_silver([2022, 2023])
    pipe.stage_gold([2022, 2023])
    other_years = [sorted(map(tuple, t.where("year = 2023").collect())) for t in (pipe.silver(), pipe.gold())]
    # a mark in the gold row of the unchanged prescriber shows that it is kept, not computed again
    marked = pipe.gold().where("year = 2022").withColumn("state", F.when(F.col("npi") == "1234567891", "kept").otherwise(F.col("state")))
    pipe.store.replace_partition(marked.checkpoint(), pipe.layout.gold, "year", 2022)

    revision = [named(1, brnd_name="VELMORA"), named(1), named(2, tot_clms="9"), named(2, tot_clms="10", brnd_name="Other"), named(4)]
    revision = feed_year(feed_df(spark, [(2022, r) for r in revision]), 2022)
    changed = {tuple(r) for r in pipe.refresh_revised(revision, 2022).collect()}
    assert changed == {("1234567892", "updated", 1, 2), ("1234567893", "removed", 1, 0), ("1234567894", "added", 0, 1)}
    gold = {r["npi"]: (r["total_claims"], r["state"]) for r in pipe.gold().where("year = 2022").collect()}
    assert gold == {"1234567891": (8, "kept"), "1234567892": (19, "OR"), "1234567894": (8, "OR")}
    assert [sorted(map(tuple, t.where("year = 2023").collect())) for t in (pipe.silver(), pipe.gold())] == other_years

    tables = [sorted(map(tuple, t.collect())) for t in (pipe.silver(), pipe.gold())]
    assert pipe.refresh_revised(revision, 2022).count() == 0
    assert [sorted(map(tuple, t.collect())) for t in (pipe.silver(), pipe.gold())] == tables
