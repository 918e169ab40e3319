"""Regridding is exact on bilinear fields and missing outside the source or at gaps."""

from __future__ import annotations

from cumulus.operators.grids import regrid


def _field(t, z):
    return 2.0 + 0.5 * t - 0.25 * z + 0.01 * t * z


def test_regrid_exact_on_bilinear_fields(spark):
    # Made-up uneven source axes and target points, some on axis values, some outside.
    ts, zs = [0.0, 1.0, 2.5, 4.0], [10.0, 12.0, 15.0, 21.0]
    src = spark.createDataFrame(
        [(1, t, z, _field(t, z)) for t in ts for z in zs if not (t == 2.5 and z == 15.0)],
        "case_id long, t double, zc double, v double",
    )
    pts = [(1, 0.5, 11.0), (1, 2.5, 12.0), (1, 4.0, 21.0), (1, 3.0, 13.0), (1, 5.0, 12.0), (1, 1.0, 9.0), (1, 3.0, 16.0)]
    points = spark.createDataFrame(pts, "case_id long, t double, zc double")
    out = {(r.t, r.zc): r.v for r in regrid(src, points, ["v"]).collect()}
    assert len(out) == len(pts)
    for t, z in [(0.5, 11.0), (2.5, 12.0), (4.0, 21.0)]:
        assert abs(out[(t, z)] - _field(t, z)) < 1e-12
    assert out[(5.0, 12.0)] is None and out[(1.0, 9.0)] is None
    # Both points need the missing corner (2.5, 15.0) with a non-zero weight.
    assert out[(3.0, 13.0)] is None and out[(3.0, 16.0)] is None
