from spendlens.operators.reports import brand_cost_drivers


def test_price_and_volume_add_up_to_the_change(spark):
    """Ten claims at 5 become twenty at 8: the price adds 3 * 15 and the claims 10 * 6.5."""
    rows = [
        (2021, "VELMORA", "SORBITREL", 4, 20.0), (2021, "VELMORA", "SORBITREL", 6, 30.0), (2022, "VELMORA", "SORBITREL", 20, 160.0),
        (2022, "SORBITREL", "SORBITREL", 9, 9.0),  # a generic
        (2022, "QUILLEX", "DORATINE", 2, 7.5),  # new, then gone
    ]
    silver = spark.createDataFrame(rows, "year int, brand_name string, generic_name string, total_claims bigint, total_drug_cost double")
    out = brand_cost_drivers(silver, (2022, 2023)).drop("generic_name").orderBy("year", "brand_name").collect()
    assert [tuple(r) for r in out] == [
        (2022, "QUILLEX", 0, 2, 0.0, 7.5, 0.0, 7.5),
        (2022, "VELMORA", 10, 20, 50.0, 160.0, 45.0, 65.0),
        (2023, "QUILLEX", 2, 0, 7.5, 0.0, 0.0, -7.5),
        (2023, "VELMORA", 20, 0, 160.0, 0.0, 0.0, -160.0),
    ]
