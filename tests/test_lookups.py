"""The broadcast hint on a dictionary depends on its proven size."""

from __future__ import annotations

from panelstats.operators.joins import checked_dictionary


def test_small_dictionary_is_broadcast_and_large_one_is_not(spark):
    # Made-up dictionary and fact rows, with an unknown and a NULL code.
    mapping = spark.createDataFrame([("SP", "São Paulo"), ("RJ", "Rio de Janeiro"), ("MG", "Minas Gerais")],
                                    "state_code string, state_name string")
    facts = spark.createDataFrame([("SP", 1), ("MG", 2), ("XX", 3), (None, 4)], "state_code string, n int")
    small = checked_dictionary(mapping, limit=3)
    large = checked_dictionary(mapping, limit=2)
    assert large is mapping
    assert small is not mapping
    for side in (small, large):
        got = sorted(facts.join(side, "state_code", "left").select("n", "state_name").collect())
        assert [tuple(r) for r in got] == [(1, "São Paulo"), (2, "Minas Gerais"), (3, None), (4, None)]
