"""Stored results that later runs replace or extend, and estimates from sketches."""

from __future__ import annotations

import itertools
import statistics

import pytest

from tally.operators import sketches, summaries
from tally.plans import audit, logs, purchases, text
from tally.sources import parts
from tally.sources.tables import log_files


@pytest.mark.parametrize(
    "query",
    [text.word_count, audit.find_anomalies, audit.purchase_csv_roundtrip, purchases.latest_purchase_per_member, logs.log_measurements],
)
def test_second_run_replaces_the_first(spark, data_root, tmp_path, query):
    folder = str(tmp_path / "result")
    query(spark, f"{data_root}/odd", folder)
    second = query(spark, f"{data_root}/sf0.001", folder)
    expected = query(spark, f"{data_root}/sf0.001")
    assert sorted(map(repr, second.collect())) == sorted(map(repr, expected.collect()))
    number, path = parts.newest_part(spark, folder)
    assert number == 1 and path.rsplit("/", 1)[-1] in second.inputFiles()[0]


def test_failed_run_leaves_the_earlier_result(spark, tmp_path):
    folder = str(tmp_path / "result")
    kept = parts.store_output(spark, "numbers", folder, spark.range(3).write.parquet)

    def fail(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        parts.store_output(spark, "numbers", folder, fail)
    assert parts.newest_part(spark, folder) == (0, kept)
    assert parts.read_parts(spark, folder).count() == 3


def test_shared_members_of_country_pairs(spark):
    rows = [(f"1{i:05}", "CA") for i in range(0, 3000)] + [(f"1{i:05}", "FR") for i in range(2000, 4000)] * 2
    rows += [("100001", "BE"), ("999", "BE"), (None, "BE"), ("100001", "xx"), ("100001", None)]
    found = {(r.country, r.other_country): r.members_estimate for r in sketches.shared_members(
        spark.createDataFrame(rows, "member_id string, country string")).collect()}
    assert found == {("CA", "FR"): 1000, ("BE", "CA"): 1}
    many = spark.range(60_000).selectExpr("string(id) AS member_id", "explode(if(id % 3 = 0, array('CA', 'FR'), array('CA'))) AS country")
    (pair,) = sketches.shared_members(many).collect()
    assert pair.members_estimate == pytest.approx(20_000, abs=0.05 * 60_000)


def test_quantiles_read_each_log_once(spark, data_root, tmp_path):
    folder, files = str(tmp_path / "sketches"), log_files(spark, f"{data_root}/sf0.001")
    paths = sorted(r.path for r in files.select("path").collect())
    for count in (len(paths) // 2, len(paths) // 2, len(paths)):
        sketches.add_new_logs(spark, folder, files.where(files.path.isin(paths[:count])))
    assert sorted(r.path for r in parts.read_parts(spark, folder, "files").collect()) == paths
    values = [tuple(r) for r in summaries.log_measurements(files).select("source", "metric", "setting", "value").collect()]
    values = sorted((tuple(map(str, v[:3])), v[3]) for v in values if v[3] is not None)
    groups = {key: [v for _, v in own] for key, own in itertools.groupby(values, key=lambda v: v[0])}
    found = {(str(r.source), str(r.metric), str(r.setting)): r for r in sketches.run_quantiles(spark, folder).collect()}
    assert set(found) == set(groups)
    for key, own in groups.items():
        assert found[key].runs == len(own)
        if len(own) <= 100:
            assert found[key].median == statistics.median_low(own)
