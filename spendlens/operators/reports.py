"""Reports over silver and gold: vaccines, repeated keys, states, revisions.

Each report aggregates in two levels (per prescriber, then per year or
state), so map-side partial aggregation bounds the shuffle whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, guarded_ratio
from spendlens.operators.ranking import median_by_group
from spendlens.operators.rollup import brand_flag, generic_flag, top_rows, vaccine_flag
from spendlens.profile import PRESCRIBER_FEED, FeedSpec


def _per_prescriber_spend(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    vaccine = vaccine_flag(spec)
    nongeneric = ~generic_flag(spec)
    money = F.col(spec.money_column)
    return silver.groupBy(spec.period_column, spec.id_column).agg(
        exact_sum(F.when(nongeneric, money).otherwise(F.lit(0.0))).alias("nongeneric_cost"),
        exact_sum(F.when(vaccine, money).otherwise(F.lit(0.0))).alias("vaccine_cost"),
        exact_sum(F.when(brand_flag(spec), money).otherwise(F.lit(0.0))).alias("brand_cost"),
        F.max(vaccine.cast("int")).alias("_has_vaccine"),
    )


def vaccine_cost_summary(silver: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Per year: prescribers, vaccine prescribers, vaccine cost, its share of
    non-generic cost, and the largest single prescriber's share of it."""
    per = _per_prescriber_spend(silver, spec)
    year = per.groupBy(spec.period_column).agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.count_if(F.col("_has_vaccine") == 1).alias("vaccine_prescribers"),
        exact_sum("vaccine_cost").alias("vaccine_cost"),
        exact_sum("nongeneric_cost").alias("_nongeneric"),
        F.max("vaccine_cost").alias("_top"),
    )
    return year.select(
        F.col(spec.period_column).cast("int").alias("year"),
        F.col("prescribers").cast("bigint"),
        F.col("vaccine_prescribers").cast("bigint"),
        "vaccine_cost",
        guarded_ratio("vaccine_cost", "_nongeneric").alias("vaccine_share"),
        guarded_ratio("_top", "vaccine_cost").alias("top_vaccine_share"),
    )


def vaccine_heavy_spenders(silver: DataFrame, year: int, n: int = 20, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """The ``n`` biggest non-generic spenders of ``year`` with their vaccine share."""
    per = _per_prescriber_spend(silver.where(F.col(spec.period_column) == int(year)), spec)
    order = [F.col("nongeneric_cost").desc_nulls_last(), F.col(spec.id_column).asc_nulls_last()]
    best = top_rows(per, order, n)
    return best.select(
        "rank",
        F.col(spec.id_column).alias("npi"),
        "nongeneric_cost",
        "vaccine_cost",
        guarded_ratio("vaccine_cost", "nongeneric_cost").alias("vaccine_share"),
        "brand_cost",
    )


def duplicate_key_groups(silver: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Keys still held by more than one silver row, with combined measures."""
    keyed = silver.groupBy(spec.period_column, *spec.key_columns).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(spec.count_column).alias("total_claims"),
        exact_sum(spec.money_column).alias("total_drug_cost"),
        F.min(spec.money_column).alias("min_cost"),
        F.max(spec.money_column).alias("max_cost"),
    )
    return keyed.where(F.col("rows") > 1).select(
        F.col(spec.period_column).cast("int").alias("year"),
        *spec.key_columns,
        F.col("rows").cast("bigint"),
        F.col("total_claims").cast("bigint"),
        "total_drug_cost",
        "min_cost",
        "max_cost",
    )


def spend_by_state_year(gold: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Gold rolled up by year and modal state, with the state's name and region.

    Unknown codes and null states get null name and region.
    """
    agg = gold.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("prescribers"),
        exact_sum("total_cost").alias("total_cost"),
        exact_sum("brand_cost").alias("brand_cost"),
    )
    names = state_codes.select(F.col("state_code").alias("state"), "state_name", "region")
    out = agg.join(names, on="state", how="left")
    return out.select(
        F.col("year").cast("int").alias("year"),
        "state",
        "state_name",
        "region",
        F.col("prescribers").cast("bigint"),
        "total_cost",
        "brand_cost",
        guarded_ratio("brand_cost", "total_cost").alias("brand_cost_share"),
    )


def revision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per npi, how a re-delivered year changes its gold totals.

    Rows appear for prescribers only in one delivery ('added', 'removed') or
    whose claims, brand claims or distinct drugs differ, or whose total or
    brand cost differs after rounding to cents ('changed').
    """
    cols = ["total_claims", "brand_claims", "distinct_drugs", "total_cost", "brand_cost"]
    b = before.select("npi", *[F.col(c).alias(f"{c}_before") for c in cols])
    a = after.select("npi", *[F.col(c).alias(f"{c}_after") for c in cols])
    j = b.join(a, on="npi", how="full_outer").withColumn("_in_b", F.col("total_cost_before").isNotNull() | F.col("total_claims_before").isNotNull())
    j = j.withColumn("_in_a", F.col("total_cost_after").isNotNull() | F.col("total_claims_after").isNotNull())

    def differs(c: str, cents: bool = False):
        x, y = F.col(f"{c}_before"), F.col(f"{c}_after")
        if cents:
            x, y = F.round(x, 2), F.round(y, 2)
        return ~x.eqNullSafe(y)

    changed = differs("total_claims") | differs("brand_claims") | differs("distinct_drugs") | differs(
        "total_cost", True
    ) | differs("brand_cost", True)
    change = (
        F.when(~F.col("_in_b"), F.lit("added"))
        .when(~F.col("_in_a"), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return j.select(
        "npi",
        change.alias("change"),
        "total_cost_before",
        "total_cost_after",
        "brand_cost_before",
        "brand_cost_after",
    ).where(F.col("change").isNotNull())


def generic_substitution_savings(silver: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Brand spending that a generic of the same ingredient could replace.

    One row per prescriber, year and ingredient with brand rows, if anyone had
    a generic of it that year. The generic's usual cost per claim is the median
    over all its rows; ``saving`` is negative where the brand is cheaper.
    """
    cost, claims = F.col(spec.money_column), F.col(spec.count_column)
    keys = [spec.period_column, spec.item_column]
    usual = median_by_group(silver.where(generic_flag(spec)).select(*keys, guarded_ratio(cost, claims).alias("_cost")), keys, "_cost")
    brand = silver.where(brand_flag(spec)).groupBy(spec.period_column, spec.id_column, spec.item_column).agg(
        F.sum(claims).alias("brand_claims"), exact_sum(cost).alias("brand_cost")
    )
    joined = brand.join(usual.withColumnRenamed("median", "generic_cost_per_claim"), on=keys, how="inner")
    return joined.select(
        F.col(spec.period_column).cast("int").alias("year"),
        F.col(spec.id_column).alias("npi"),
        F.col(spec.item_column).alias("generic_name"),
        "brand_claims",
        "brand_cost",
        "generic_cost_per_claim",
        (F.col("brand_cost") - F.col("brand_claims") * F.col("generic_cost_per_claim")).alias("saving"),
    )


def brand_cost_drivers(silver: DataFrame, years: Sequence[int], spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Each brand drug's change in cost from the year before, split into a price and a volume part.

    One row per year in ``years`` and drug with brand rows in that year or the
    one before. A change of price counts at the mean of both years' claims, a
    change of claims at the mean of both prices, so that the parts add up. A
    drug new or gone is all volume.
    """
    drug = [spec.brand_column, spec.item_column]
    yearly = silver.where(brand_flag(spec)).groupBy(F.col(spec.period_column).cast("int").alias("year"), *drug).agg(
        F.sum(spec.count_column).alias("claims"), exact_sum(F.col(spec.money_column)).alias("cost")
    )
    # every yearly total is one year's "after" and the next one's "before"
    sides = yearly.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("year", F.col("year") + F.col("side"))
    total = lambda c, side: F.coalesce(F.max(F.when(F.col("side") == side, F.col(c))), F.lit(0).cast(yearly.schema[c].dataType))
    both = sides.where(F.col("year").isin(list(years))).groupBy("year", *drug).agg(
        total("claims", 1).alias("claims_before"),
        total("claims", 0).alias("claims_after"),
        total("cost", 1).alias("cost_before"),
        total("cost", 0).alias("cost_after"),
    )
    before, after = F.col("claims_before"), F.col("claims_after")
    old_price, new_price = F.try_divide("cost_before", before), F.try_divide("cost_after", after)
    price_effect = (new_price - old_price) * (before + after) / 2
    volume_effect = (after - before) * (old_price + new_price) / 2
    return both.select(
        "year", F.col(spec.brand_column).alias("brand_name"), F.col(spec.item_column).alias("generic_name"),
        "claims_before", "claims_after", "cost_before", "cost_after",
        F.coalesce(price_effect, F.lit(0.0)).alias("price_effect"),
        F.coalesce(volume_effect, F.col("cost_after") - F.col("cost_before")).alias("volume_effect"),
    )
