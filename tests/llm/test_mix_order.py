"""The order in which a mix reads its documents."""

from __future__ import annotations

from panelstats.llm import source_mixing


def test_each_epoch_has_its_own_order_of_whole_blocks(spark):
    sizes = {"large": 4000, "small": 400}
    rows = [(i, "one two three", source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mixed(docs, max_repeats=2.5, blocks=16).where("source = 'small'").orderBy("mix_order").collect()
    epochs = [[r.doc_id for r in mix if r.epoch == e] for e in range(3)]
    assert sorted(epochs[0]) == sorted(epochs[1]) == list(range(400)) and 0 < len(epochs[2]) < 400
    assert epochs[0] != epochs[1]
    assert [r.epoch for r in mix] == sorted(r.epoch for r in mix) and 0 <= mix[0].mix_order and mix[-1].mix_order <= 1.01

    # Documents that share a block are neighbours in every epoch, but blocks follow in another order.
    chosen = docs.where("source = 'small'").selectExpr("doc_id", "pmod(xxhash64(17, doc_id, length(text)), 16L) AS block")
    block = {r.doc_id: r.block for r in chosen.collect()}
    orders = []
    for epoch in epochs:
        seen = [block[i] for i in epoch]
        order = [b for i, b in enumerate(seen) if not i or seen[i - 1] != b]
        assert len(order) == len(set(order))
        orders.append(order)
    assert orders[0] != orders[1]
