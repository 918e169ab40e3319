"""Column-model grids: common units, regridding, differences and final profiles.

A grid table holds one row per (case_id, source, t, zc) cell.  Sources have
their own, uneven time and height axes, so comparing two sources means
interpolating one onto the other's points first.

Regridding never pairs every target point with every source cell.  Each axis
is reduced to its distinct values, and a point's bracketing values are found
by one ordered scan of the merged axis (source values and target values of one
case sorted together), which costs O(n log n) in the axis length.  Each target
point then names at most four corner cells, and a single equi-join fetches
them all.  A case's whole grid is never gathered in one task; only its 1-D
axes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_KEY = ("case_id", "source", "t", "zc")
RAW_VARIABLES = ("na", "nc", "qv", "qc")
COMMON_VARIABLES = ("N_aer", "N_liq", "q_v", "q_liq")
REFERENCE_SOURCE = "particle_ref"


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (case_id, source, t, zc); repeated cells are copies."""
    return cells.dropDuplicates(list(GRID_KEY))


def specific_content(mixing_ratio: Column) -> Column:
    """q = r / (1 + r): a mixing ratio as a specific content."""
    return mixing_ratio / (F.lit(1.0) + mixing_ratio)


def with_specific_content(cells: DataFrame) -> DataFrame:
    """Cells in common units: numbers as stored, vapour and liquid as specific contents.

    Liquid water is stored in g/kg, so it is divided by 1000 first.
    """
    return cells.select(
        "case_id",
        "source",
        "t",
        "zc",
        F.col("na").alias("N_aer"),
        F.col("nc").alias("N_liq"),
        specific_content(F.col("qv")).alias("q_v"),
        specific_content(F.col("qc") / F.lit(1000.0)).alias("q_liq"),
    )


def final_slice(cells: DataFrame) -> DataFrame:
    """Each (case_id, source)'s cells at its own last time, in common units."""
    last = cells.groupBy("case_id", "source").agg(F.max("t").alias("t"))
    at_last = cells.join(last, ["case_id", "source", "t"], "left_semi")
    return with_specific_content(distinct_cells(at_last))


def _brackets(src_axis: DataFrame, target_axis: DataFrame, by: Sequence[str], coord: str) -> DataFrame:
    """Per (by, target value): the source values lo <= x and hi > x around it, and the weight of hi.

    Both inputs hold distinct (by, coord) rows.  ``inside`` is false when x is
    below the smallest or above the largest source value; x equal to a source
    value takes it exactly (weight 0 on hi).
    """
    following = F.lead(coord).over(Window.partitionBy(*by).orderBy(coord))
    span = F.struct(F.col(coord).alias("lo"), following.alias("hi"))
    source = src_axis.select(*by, F.col(coord).alias("_x"), F.lit(0).alias("_tgt"), span.alias("_s"))
    merged = source.unionByName(target_axis.select(*by, F.col(coord).alias("_x"), F.lit(1).alias("_tgt")), allowMissingColumns=True)
    order = Window.partitionBy(*by).orderBy("_x", "_tgt").rowsBetween(Window.unboundedPreceding, 0)
    scanned = merged.select(*by, "_x", "_tgt", F.last("_s", ignorenulls=True).over(order).alias("_s"))
    scanned = scanned.where(F.col("_tgt") == 1).select(*by, "_x", "_s.lo", "_s.hi")
    x, lo_c, hi_c = F.col("_x"), F.col("lo"), F.col("hi")
    inside = lo_c.isNotNull() & (hi_c.isNotNull() | (x == lo_c))
    weight = F.when(hi_c.isNull(), F.lit(0.0)).otherwise((x - lo_c) / (hi_c - lo_c))
    return scanned.select(
        *by,
        x.alias(coord),
        inside.alias(f"_in_{coord}"),
        lo_c.alias(f"{coord}0"),
        F.coalesce(hi_c, lo_c).alias(f"{coord}1"),
        weight.alias(f"_w_{coord}"),
    )


def regrid(
    src: DataFrame,
    points: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = ("case_id",),
) -> DataFrame:
    """Bilinear interpolation of ``src`` cells onto ``points`` within each ``by`` group.

    ``src`` holds distinct cells (by..., t, zc, variables...); ``points`` holds
    distinct (by..., t, zc).  One row per point.  A value is null outside the
    source's range on either axis, or where a corner with non-zero weight is
    missing or null.
    """
    by = list(by)
    t_src = src.select(*by, "t").distinct()
    z_src = src.select(*by, "zc").distinct()
    t_br = _brackets(t_src, points.select(*by, "t").distinct(), by, "t")
    z_br = _brackets(z_src, points.select(*by, "zc").distinct(), by, "zc")
    located = points.join(t_br, [*by, "t"]).join(z_br, [*by, "zc"])
    a, b = F.col("_w_t"), F.col("_w_zc")
    one = F.lit(1.0)
    corners = F.array(
        F.struct(F.col("t0").alias("ct"), F.col("zc0").alias("cz"), ((one - a) * (one - b)).alias("w")),
        F.struct(F.col("t1").alias("ct"), F.col("zc0").alias("cz"), (a * (one - b)).alias("w")),
        F.struct(F.col("t0").alias("ct"), F.col("zc1").alias("cz"), ((one - a) * b).alias("w")),
        F.struct(F.col("t1").alias("ct"), F.col("zc1").alias("cz"), (a * b).alias("w")),
    )
    inside = F.col("_in_t") & F.col("_in_zc")
    # Points outside the range keep one placeholder corner so they still give a row.
    placeholder = F.array(F.struct(F.lit(None).cast("double").alias("ct"), F.lit(None).cast("double").alias("cz"), F.lit(0.0).alias("w")))
    needed = F.when(inside, F.filter(corners, lambda c: c["w"] != 0)).otherwise(placeholder)
    exploded = located.select(*by, "t", "zc", inside.alias("_inside"), F.explode(needed).alias("_c")).select(
        *by, "t", "zc", "_inside", F.col("_c.ct").alias("_ct"), F.col("_c.cz").alias("_cz"), F.col("_c.w").alias("_w")
    )
    corner_cells = src.select(*by, F.col("t").alias("_ct"), F.col("zc").alias("_cz"), *variables)
    fetched = exploded.join(corner_cells, [*by, "_ct", "_cz"], "left")
    aggs = [F.count(F.lit(1)).alias("_corners"), F.min("_inside").alias("_inside")]
    for v in variables:
        aggs += [F.count(v).alias(f"_n_{v}"), F.sum(F.col("_w") * F.col(v)).alias(f"_s_{v}")]
    grouped = fetched.groupBy(*by, "t", "zc").agg(*aggs)
    complete = F.col("_inside")
    return grouped.select(
        *by,
        "t",
        "zc",
        *[F.when(complete & (F.col(f"_n_{v}") == F.col("_corners")), F.col(f"_s_{v}")).alias(v) for v in variables],
    )


def regrid_sources(cells: DataFrame, src: str, target: str, variables: Sequence[str] = RAW_VARIABLES) -> DataFrame:
    """``src``'s cells interpolated onto ``target``'s points of the same case."""
    clean = distinct_cells(cells.where(F.col("source").isin(src, target)))
    src_cells = clean.where(F.col("source") == src).select("case_id", "t", "zc", *variables)
    points = clean.where(F.col("source") == target).select("case_id", "t", "zc").distinct()
    return regrid(src_cells, points, variables)


def grid_difference(cells: DataFrame, reference: str = REFERENCE_SOURCE) -> DataFrame:
    """Each non-reference source, in common units and regridded onto the reference points, minus the reference."""
    common = with_specific_content(distinct_cells(cells))
    ref = common.where(F.col("source") == reference).drop("source")
    models = common.where(F.col("source") != reference)
    # Every reference point of a case, once for each model source present in that case.
    pairs = models.select("case_id", "source").distinct()
    points = ref.select("case_id", "t", "zc").join(pairs, "case_id")
    interpolated = regrid(models, points, COMMON_VARIABLES, by=("case_id", "source"))
    joined = interpolated.alias("m").join(ref.alias("r"), ["case_id", "t", "zc"])
    return joined.select(
        "case_id",
        "source",
        "t",
        "zc",
        *[(F.col(f"m.{v}") - F.col(f"r.{v}")).alias(v) for v in COMMON_VARIABLES],
    )


def deviation_contrast(diffs: DataFrame, a: str = "bulk_one_moment", b: str = "bulk_two_moment") -> DataFrame:
    """|diff of a| - |diff of b| per shared (case_id, t, zc); negative means a is closer."""
    da = diffs.where(F.col("source") == a).drop("source").alias("a")
    db = diffs.where(F.col("source") == b).drop("source").alias("b")
    joined = da.join(db, ["case_id", "t", "zc"])
    return joined.select(
        "case_id", "t", "zc", *[(F.abs(F.col(f"a.{v}")) - F.abs(F.col(f"b.{v}"))).alias(v) for v in COMMON_VARIABLES]
    )


def difference_summary(diffs: DataFrame) -> DataFrame:
    """Per (case_id, source, variable): points with a difference, mean and max absolute difference."""
    stacked = diffs.unpivot(["case_id", "source", "t", "zc"], list(COMMON_VARIABLES), "variable", "diff")
    d = F.abs(F.col("diff"))
    return stacked.groupBy("case_id", "source", "variable").agg(
        F.count("diff").alias("points"), F.avg(d).alias("mean_abs_diff"), F.max(d).alias("max_abs_diff")
    )


def write_grid(cells: DataFrame, path: str) -> None:
    """Store cells partitioned by source, replacing the target."""
    cells.write.mode("overwrite").partitionBy("source").parquet(path)


def read_grid(spark, path: str, source: str) -> DataFrame:
    """Cells of one source; the filter on the partition column prunes the other sources' files."""
    stored = spark.read.parquet(path).where(F.col("source") == F.lit(source))
    return stored.select("case_id", "source", "t", "zc", *RAW_VARIABLES)


# Variable names of array-form grids and their names in cell tables.
ARRAY_NAMES = {"na": "N_aer", "nc": "N_liq", "qv": "qv", "qc": "qc"}


def grid_from_arrays(arrays: DataFrame) -> DataFrame:
    """Cells from array-form grids: one row per (case_id, source, zc) with arrays over time.

    Input columns: case_id, source, zc, ``t`` (time coordinates) and one array
    per variable in ``ARRAY_NAMES``, aligned with ``t``.  Output: one row per
    (case_id, source, t, zc) with the variables renamed (na to N_aer, nc to
    N_liq).  Each input row holds one height's series, so no task ever holds a
    whole grid.
    """
    zipped = F.arrays_zip(F.col("t").alias("t"), *[F.col(v).alias(v) for v in ARRAY_NAMES])
    cells = arrays.select("case_id", "source", "zc", F.explode(zipped).alias("_c"))
    return cells.select(
        "case_id", "source", F.col("_c.t").alias("t"), "zc", *[F.col(f"_c.{v}").alias(n) for v, n in ARRAY_NAMES.items()]
    )
