"""Estimates against brute force, and sanity of the learned detectors."""

from __future__ import annotations

from loglens.operators.parsing import valid_requests
from loglens.plans import models, products, topic
from loglens.sources.tables import read_table


def _rank_ok(values: list, q: float, got) -> bool:
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_topic_lag_quantiles(spark, sf_medium):
    rows = topic.topic_event_lag(spark, sf_medium).collect()
    assert rows
    for r in rows:
        assert r.late_count <= r.record_count
        assert r.p50_lag_s <= r.p99_lag_s <= r.max_lag_s


def test_heavy_hitters_bounds(spark, sf_medium):
    counts = {(r.product_id, r.product_category): r.request_count for r in products.product_request_counts(spark, sf_medium).collect()}
    n = sum(counts.values())
    got = {(r.product_id, r.product_category): r.est_count for r in products.approx_top_products(spark, sf_medium).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, e in got.items():
        assert abs(e - counts[key]) <= 0.001 * n


def test_learned_thresholds_cover_every_hour(spark, sf_medium):
    out = models.learned_error_thresholds(spark, sf_medium)
    rows = out.collect()
    assert {(r.error_code, r.hour_of_day) for r in rows} == {(c, h) for c in (404, 500) for h in range(24)}
    assert all(r.learned_threshold > r.median_count for r in rows)


def test_forecast_one_row_per_code(spark, sf_medium):
    rows = models.error_count_forecast(spark, sf_medium).collect()
    assert sorted(r.error_code for r in rows) == [404, 500]
    assert all(r.forecast_low <= r.forecast <= r.forecast_high for r in rows)


def test_every_active_client_gets_a_cluster(spark, sf_small):
    out = models.client_behaviour_clusters(spark, sf_small, k=3)
    clients = valid_requests(read_table(spark, sf_small, "log_lines")).select("client_ip").distinct().count()
    assert out.count() == clients
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2}
