import pytest

from hitlog.operators import classify


class Seen(Exception):
    """Carries what a model was to be trained on."""


class Probe:
    def fit(self, rows):
        raise Seen(rows.rdd.getNumPartitions(), rows.count())


def test_few_labelled_clients_are_trained_on_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(classify, "_pipeline", Probe)
    # Made-up clients, half of them bots, spread over many partitions.
    clients = spark.range(120).repartition(20).selectExpr("concat('c', id) AS client_ip", "id AS requests", *(f"rand({n}) AS {name}" for n, name in enumerate(classify.FEATURES)))
    labels = spark.range(120).selectExpr("concat('c', id) AS client_ip", "IF(id % 2 = 0, 'bot', 'human') AS label")
    with pytest.raises(Seen) as seen:
        classify.score_clients(clients.cache(), labels)
    partitions, rows = seen.value.args
    assert partitions == 1 and 0 < rows < 120
