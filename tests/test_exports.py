"""Shared logs and the shop's demand table: laws, formats and failed writes."""

from __future__ import annotations

import hmac

import pytest
from loglens.plans import jobs
from loglens.sources.sinks import current_version


def test_reports_and_alerts_in_other_formats(spark, sf_small, tmp_path):
    options = {"compression": "gzip"}
    report = jobs.top_products_job(spark, sf_small, target=str(tmp_path / "top"), fmt="json", options=options)
    assert report.count() == spark.read.json(current_version(spark, str(tmp_path / "top"))).count() == 10
    alerts = jobs.batch_error_alerts_job(spark, sf_small, size=200, target=str(tmp_path / "alerts"), fmt="json", options=options)
    assert alerts.count() == spark.read.json(str(tmp_path / "alerts")).count()
