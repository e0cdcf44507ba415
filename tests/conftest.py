"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from replenish.session import build_session

    warehouse = tmp_path_factory.mktemp("warehouse")
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", "replenish-tests", 8, {
        "spark.replenish.warehouse": str(warehouse),
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def marts(spark, data_dir):
    """Tables of the smallest sample folder, those that many tests read computed once."""
    from replenish.operators.ranking import checkpoint
    from replenish.plans.marts import Marts

    m = Marts(spark, f"{data_dir}/sf0.001")
    for name in ("clean_issues", "clean_returns", "ledger", "inventory_fact", "history", "forecast", "policy", "plan"):
        m.use(name, checkpoint(getattr(m, name)))
    return m
