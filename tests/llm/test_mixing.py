from pyspark.sql import functions as F

from kindred.llm import mixing


def water_level(sizes, weights, share=1.5, most=2):
    """Targets by dealing the excess again until nobody exceeds their limit."""
    open_, targets, left = set(range(len(sizes))), {}, share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total > most * sizes[i] + 1e-9}
        if not over:
            return [targets.get(i, left * weights[i] / total) for i in range(len(sizes))]
        for i in over:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in over)
        open_ -= over
    return [targets[i] for i in range(len(sizes))]


def test_targets_and_repeats(documents):
    sizes = {"a": 900, "b": 40, "c": 300, "d": 5, None: 60}
    rows, i = [], 0
    for source, size in sizes.items():
        for part in range(size // 5):
            rows.append((i, "w1 w2\tw3\nw4 w5", "en", source))
            i += 1
    mixed = mixing.mix_sources(documents(rows)).cache()
    got = {r.source: r for r in mixed.groupBy("row.source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()}
    wanted = water_level([900, 40, 300, 5, 60], [3, 1, 2, 3, 1])
    for (source, size), target in zip(sizes.items(), wanted):
        assert abs(got[source].target - target) < 1e-6
        assert got[source].size == size and abs(got[source].taken - target) <= 5
    assert mixed.where("taken > 2 * size or size(positions) * size != taken").count() == 0
    order = [r.doc_id for r in mixing.training_order(mixed).collect()]
    assert len(order) == mixed.agg(F.sum(F.size("positions"))).first()[0]
    assert order == [r.doc_id for r in mixing.training_order(mixing.mix_sources(documents(rows[::-1]))).collect()]


def test_schedules_move_sources_in_time(documents):
    rows = [(i, "x " * 10, "en", "early" if i % 2 else "late") for i in range(400)]
    mixed = mixing.mix_sources(documents(rows), schedules=((2.0, 0.0), (0.0, 2.0)), share=1.0)
    mean = {r[0]: r[1] for r in mixed.select("row.source", F.explode("positions").alias("p"))
            .groupBy("source").agg(F.avg("p")).collect()}
    assert abs(mean["early"] - 1 / 3) < 0.02 and abs(mean["late"] - 2 / 3) < 0.02


def test_odd_rows(odd_documents):
    mixed = mixing.mix_sources(odd_documents)
    assert mixed.count() == 7
    assert mixed.where("row.doc_id in (1, 2, 3) and (size != 0 or taken != 0)").count() == 0
    assert mixing.training_order(mixed).columns == odd_documents.columns
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0
