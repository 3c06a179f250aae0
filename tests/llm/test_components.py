"""Connected components of long paths and stars."""

from __future__ import annotations

from loglens.llm.components import connected_components


def test_paths_stars_and_odd_edges(spark):
    path = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(60)]
    star = [(200, i) for i in range(201, 260)]
    odd = [(None, 5), (300, 300), (401, 400), (401, 400), (400, 401)]
    out = connected_components(spark.createDataFrame(path + star + odd, "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in out}
    on_path = {x for e in path for x in e}
    assert len(out) == len(found)
    assert found == {x: min(on_path) for x in on_path} | {i: 200 for i in range(200, 260)} | {400: 400, 401: 400}
