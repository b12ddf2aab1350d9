"""Sizing of session settings from the input."""

from __future__ import annotations

import os

from shoplens.plans.tuning import MIB, input_bytes, scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * MIB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * (1 << 40), cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "81920"
    mid = scale_settings(1 << 40, cores=64)
    assert int(mid["spark.sql.shuffle.partitions"]) == 820
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_bytes_counts_data_files(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    expected = sum(
        os.path.getsize(os.path.join(folder, f, p))
        for f in os.listdir(folder)
        if os.path.isdir(os.path.join(folder, f))
        for p in os.listdir(os.path.join(folder, f))
        if not p.startswith(("_", "."))
    ) + sum(
        os.path.getsize(os.path.join(folder, f))
        for f in os.listdir(folder)
        if os.path.isfile(os.path.join(folder, f)) and not f.startswith(("_", "."))
    )
    assert input_bytes(spark, folder) == expected
