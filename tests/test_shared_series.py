"""Weather series shared by the inputs that read the same sensors."""

from __future__ import annotations

from pvsweep.operators.shared_series import copy_to_inputs, first_alike, only_first


def test_inputs_with_the_same_sensors_share_a_series(spark):
    rows = [(1, "A", "y", 3, None), (1, "A", "x", 3, None), (1, "B", "x", 3, 4), (2, "A", "x", 3, None)]
    inputs = spark.createDataFrame(rows, "site_id long, inverter string, mppt string, g int, t int")
    alike = first_alike(inputs, ["g", "t"])
    carriers = only_first(inputs, alike)
    assert {tuple(r)[:3] for r in carriers.collect()} == {(1, "A", "x"), (1, "B", "x"), (2, "A", "x")}
    copies = copy_to_inputs(carriers, alike)
    assert copies.columns == inputs.columns
    assert sorted(copies.collect()) == sorted(inputs.collect())
