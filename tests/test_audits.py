"""Cleaning audits on the hand-built catalog: each listed outcome is worked out by hand."""

from decimal import Decimal

from transitlake.plans import audits


def _outcomes(df):
    return {(r.source, r.field, r.raw_value): (r.cleaned, r.n) for r in df.collect()}


def test_raw_cell_counts_cover_every_present_cell(catalog):
    counts = audits.raw_cell_counts(catalog).collect()
    dates = {}
    for r in counts:
        if r.field == "date":
            dates[r.source] = dates.get(r.source, 0) + r.n
    # Usable sheets only: the ragged file, the legacy workbook and undiscovered files add nothing.
    assert dates == {"subway": 5, "bus": 1, "streetcar": 1}
    # The short line has no line or vehicle cell, so those fields count four subway cells.
    per_field = {}
    for r in counts:
        if r.source == "subway":
            per_field[r.field] = per_field.get(r.field, 0) + r.n
    assert per_field["line"] == 4 and per_field["vehicle"] == 4 and per_field["station"] == 5


def test_null_tokens(catalog):
    got = {k: v[1] for k, v in _outcomes(audits.null_token_cells(catalog)).items()}
    assert got == {
        ("subway", "station", "N/A"): 1,
        ("subway", "day", ""): 1,
        ("subway", "code", ""): 1,
        ("subway", "min_gap", ""): 1,
        ("bus", "min_gap", ""): 1,
    }
    assert all(v[0] is None for v in _outcomes(audits.null_token_cells(catalog)).values())


def test_trimmed_cells(catalog):
    got = _outcomes(audits.trimmed_cells(catalog))
    assert got == {("subway", "station", " KING STN "): ("KING STN", 1)}


def test_date_outcomes(catalog):
    got = _outcomes(audits.date_outcomes(catalog))
    assert got == {
        ("subway", "date", "2024-07-01"): ("2024-07-01", 1),
        ("subway", "date", "7/2/2024"): ("2024-07-02", 1),
        ("subway", "date", "soon"): (None, 1),
        ("subway", "date", "2024-07-03"): ("2024-07-03", 1),
        ("subway", "date", "2024-07-04"): ("2024-07-04", 1),
        ("bus", "date", "2024-07-05"): ("2024-07-05", 1),
        ("streetcar", "date", "2024-07-10 00:00:00"): ("2024-07-10", 1),
    }


def test_time_outcomes(catalog):
    got = _outcomes(audits.time_outcomes(catalog))
    assert got == {
        ("subway", "time", "07:05"): ("07:05:00", 3),
        ("subway", "time", "7:05 PM"): ("19:05:00", 1),
        ("subway", "time", "25:61"): (None, 1),
        ("bus", "time", "08:00"): ("08:00:00", 1),
    }


def test_bound_outcomes(catalog):
    got = _outcomes(audits.bound_outcomes(catalog))
    assert got == {
        ("subway", "bound", "N"): ("N", 3),
        ("subway", "bound", "north"): ("N", 1),
        ("subway", "bound", "NB"): (None, 1),
        ("bus", "bound", "S"): ("S", 1),
    }


def test_numeric_outcomes(catalog):
    got = {k: (None if c is None else Decimal(c), n) for k, (c, n) in _outcomes(audits.numeric_outcomes(catalog)).items()}
    assert got[("subway", "min_delay", "5")] == (Decimal(5), 3)
    assert got[("subway", "min_delay", "x")] == (None, 1)
    assert got[("subway", "min_delay", "2.5")] == (Decimal("2.5"), 1)
    assert got[("subway", "min_gap", "-3")] == (Decimal(-3), 1)
    assert got[("subway", "min_gap", "")] == (None, 1)
    assert got[("subway", "vehicle", "5491.0")] == (Decimal(5491), 1)
    assert got[("bus", "vehicle", "8001")] == (Decimal(8001), 1)
    assert got[("streetcar", "min_delay", "15")] == (Decimal(15), 1)
    assert sum(n for k, (_, n) in got.items() if k[:2] == ("subway", "vehicle")) == 4


def test_absent_fields(catalog):
    got = {}
    for r in audits.absent_fields(catalog).collect():
        got.setdefault((r.raw_file, r.n_lines), set()).add(r.field)
    assert got == {
        ("raw_bus/bus_2024_07.CSV", 1): {"day", "code"},
        ("raw_streetcar/streetcar_2024.xlsx", 1): {"time", "day", "bound", "code", "min_gap", "vehicle"},
        ("raw_subway/header_only.csv", 0): {"time", "day", "line", "bound", "code", "min_delay", "min_gap", "vehicle"},
    }


def test_merged_sheets(catalog):
    got = [tuple(r) for r in audits.merged_sheets(catalog).collect()]
    # The empty workbook is unreadable and the legacy one is not a workbook the batch reads.
    assert got == [("raw_streetcar/streetcar_2024.xlsx", "streetcar", 1, "Jul 2024", 5, 1, 1)]
