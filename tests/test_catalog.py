"""The command-line catalog lists every ready-made query with its purpose."""

from __future__ import annotations

import contextlib
import io

from tally.__main__ import main
from tally.plans.catalog import queries


def test_catalog_holds_every_query_with_a_purpose():
    catalog = queries()
    assert len(catalog) >= 80
    for name in ("top_countries", "find_anomalies", "ingest_requests_stream", "host_ranking_from_logs", "word_count"):
        assert name in catalog
    assert all((func.__doc__ or "").strip() for func in catalog.values())


def test_list_command_prints_one_line_per_query():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    lines = out.getvalue().splitlines()
    assert len(lines) == len(queries())
    assert any(line.startswith("top_countries ") for line in lines)
