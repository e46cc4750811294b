"""Exported rankings and link files, checked against plain-Python versions of each rule."""

from __future__ import annotations

import csv
import math
import re

import pandas as pd
import pytest

from comparing import rows_of_spark, tables_dir
from kindred.plans import exports

SCALES = ["sf0.001", "odd"]
NUMBER = re.compile(r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN)$")


def parse_line(file_name: str, line: str):
    """Parse one ranking line with Python's csv module."""
    if line == "":
        return "blank", None, None, None
    fields = next(csv.reader([line], quotechar='"', doublequote=True))
    expected = 3 if "_by_site" in file_name else 2
    if len(fields) != expected or not NUMBER.match(fields[1]):
        return "invalid", None, None, None
    return "ok", fields[0], float(fields[1]), fields[2] if expected == 3 else None


def python_parse(scale: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{tables_dir(scale)}/score_exports.parquet")
    out = [dict(export_id=r.export_id, line_no=r.line_no, file_name=r.file_name,
                **dict(zip(["status", "username", "score", "site"], parse_line(r.file_name, r.line))))
           for r in lines.itertuples()]
    df = pd.DataFrame(out)
    df["score"] = pd.Series([r["score"] for r in out], dtype=object)
    return df


def python_clean(scale: str) -> pd.DataFrame:
    p = python_parse(scale)
    ok = p[p.status == "ok"].copy()
    ok["score"] = ok.score.astype(float)
    return ok[ok.score.map(math.isfinite) & ~ok.username.isin(["[deleted]", "PROPOSAL"])]


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 6)
        return None if v is pd.NA else v
    return sorted((tuple(norm(getattr(r, c)) for c in cols) for r in df.itertuples()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_matches_csv_module(spark, scale):
    got = rows_of_spark(exports.score_export_parse(spark, tables_dir(scale)))
    want = _rows(python_parse(scale), ["export_id", "line_no", "status", "username", "score", "site"])
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_clean_scores(spark, scale):
    got = rows_of_spark(exports.clean_scores(spark, tables_dir(scale)))
    assert got == _rows(python_clean(scale), ["export_id", "line_no", "username", "score", "site"])


@pytest.mark.parametrize("scale", SCALES)
def test_best_per_username(spark, scale):
    c = python_clean(scale).sort_values(["score", "line_no"], ascending=[False, True])
    best = c.groupby(["export_id", "username"], as_index=False).head(1)
    got = rows_of_spark(exports.best_per_username(spark, tables_dir(scale)))
    assert got == _rows(best, ["export_id", "username", "score", "site", "line_no"])


def test_outreach_links(spark):
    c = python_clean("sf0.001")
    c = c[(c.export_id == 1) & (c.score > 0.7)].copy()
    c["profile_url"] = "https://forum.example.com/user/" + c.username
    c["message_url"] = "https://forum.example.com/message/compose/?to=" + c.username
    got = rows_of_spark(exports.outreach_links(spark, tables_dir("sf0.001")))
    assert got == _rows(c, ["line_no", "username", "score", "profile_url", "message_url"])


def python_site_report(scale: str, export_id: int = 2) -> pd.DataFrame:
    cut = {"wellness": 0.2, "woodcraft": 0.1}
    c = python_clean(scale)
    c = c[(c.export_id == export_id) & (c.score > min(cut.values()))]
    c = c.sort_values(["score", "username", "line_no"], ascending=[False, True, True]).copy()
    c["rank"] = range(1, len(c) + 1)
    return c[c.apply(lambda r: r.site in cut and r.score > cut[r.site], axis=1)]


@pytest.mark.parametrize("scale", SCALES)
def test_site_report_and_chart_rows(spark, scale):
    report = python_site_report(scale)
    got = rows_of_spark(exports.site_report(spark, tables_dir(scale)))
    assert got == _rows(report, ["rank", "username", "score", "site", "line_no"])
    best = report.sort_values(["score", "rank"], ascending=[False, True]).groupby(["site", "username"]).head(1)
    got = rows_of_spark(exports.site_chart_rows(spark, tables_dir(scale)))
    assert got == _rows(best, ["site", "username", "score", "rank"])


@pytest.mark.parametrize("scale", SCALES)
def test_forum_report(spark, scale):
    links = pd.read_parquet(f"{tables_dir(scale)}/link_exports.parquet")
    links = links[links.export_id == 1]
    c = python_clean(scale)
    c = c[(c.export_id == 1) & (c.score > 0.85)].groupby("username").score.max()
    rows = []
    for r in links.itertuples():
        name = None
        for prefix in ("https://forum.example.com/message/compose/?to=", "https://forum.example.com/user/"):
            if r.line.startswith(prefix):
                name = r.line[len(prefix):]
                break
        rows.append(dict(line_no=r.line_no, username=name, link=r.line,
                         score=c.get(name, float("nan")) if name is not None else float("nan")))
    want = [(a, b, c_, None if isinstance(d, float) and math.isnan(d) else round(d, 6))
            for a, b, c_, d in sorted(((x["line_no"], x["username"], x["link"], x["score"]) for x in rows),
                                      key=repr)]
    got = rows_of_spark(exports.forum_report(spark, tables_dir(scale)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_validation_summary(spark, scale):
    p = python_parse(scale)
    lines = pd.read_parquet(f"{tables_dir(scale)}/score_exports.parquet")
    clean = python_clean(scale)
    want = []
    for (eid, fname), g in p.groupby(["export_id", "file_name"]):
        text = lines[lines.export_id == eid]
        nonblank = text[text.line != ""]
        ok = g[g.status == "ok"]
        best = clean[clean.export_id == eid].score
        want.append((eid, fname, len(g), len(ok), int((g.status == "invalid").sum()),
                     int((g.status == "blank").sum()), int(ok.score.map(math.isnan).sum()),
                     ok.username.nunique(), len(nonblank) - nonblank.line.nunique(),
                     round(best.max(), 6) if len(best) else None))
    got = rows_of_spark(exports.export_validation_summary(spark, tables_dir(scale)))
    assert got == sorted(want, key=repr)


def test_histogram_covers_every_bin(spark):
    got = exports.score_histogram(spark, tables_dir("sf0.001")).toPandas()
    c = python_clean("sf0.001")
    c = c[(c.score >= 0) & (c.score <= 1)]
    assert len(got) == 20 * got.export_id.nunique()
    for eid, g in got.groupby("export_id"):
        sc = c[c.export_id == eid].score
        bins = [min(math.floor(s / 0.05), 19) for s in sc]
        for r in g.itertuples():
            assert r.count == bins.count(r.bin)
            assert abs(r.lower - r.bin * 0.05) < 1e-12


def test_quantiles_within_rank_error(spark):
    got = exports.score_quantiles_approx(spark, tables_dir("sf0.001")).toPandas()
    c = python_clean("sf0.001")
    for r in got.itertuples():
        s = sorted(c[c.export_id == r.export_id].score)
        n = len(s)
        want_rank = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r.value]
        assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_csv_roundtrip_keeps_every_name(spark):
    got = exports.score_csv_roundtrip(spark, tables_dir("odd")).toPandas()
    p = python_parse("odd")
    ok = p[p.status == "ok"].copy()
    ok["score"] = ok.score.astype(float)
    ok = ok[ok.score.map(math.isfinite)]
    want = ok.sort_values(["score", "username"], ascending=[False, True], kind="stable")
    assert list(got.position) == list(range(1, len(want) + 1))
    assert list(got.username) == list(want.username)
    assert [round(v, 12) for v in got.score] == [round(v, 12) for v in want.score]
