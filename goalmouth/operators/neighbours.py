"""Exact k-nearest-neighbour search in two dimensions, without a cross join.

Points with equal coordinates are grouped into one *site*, and at most k + 1 points per site are
needed. Points are counted in a hierarchy of grids whose cell size doubles at each level. The
smallest cell that contains a site and more than k points bounds the distance to the site's k-th
neighbour, so only the adjacent cells of that grid have to be searched.

A site searches a grid only if its cell in the next finer grid is sparse. Each cell is therefore
searched by O(k) sites, however skewed the point distribution is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.joins import lookup_join
from goalmouth.operators.ranking import top_k_per_group
from goalmouth.sources.scratch import materialize, materialize_and_measure

_COORDINATE_COLUMNS = ["x", "y"]
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, k: int, min_cell_size: float = 2.0**-18
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, excluding the point itself.

    ``points`` must have a unique ``id`` and non-negative ``x`` and ``y``. Returns ``id``, the
    1-based rank ``place``, ``neighbour`` and the Euclidean ``distance``; ties go to the smaller id.
    ``min_cell_size`` is a power of two close to the minimum distance between distinct sites. It
    affects performance only, not the result.
    """
    points = materialize(points.select("id", *_COORDINATE_COLUMNS))
    sites, site_metrics = materialize_and_measure(
        top_k_per_group(points, _COORDINATE_COLUMNS, ["id"], k + 1)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.collect_list("id").alias("members")),
        F.max(F.greatest(*_COORDINATE_COLUMNS)).alias("largest"),
    )
    max_level = int((site_metrics["largest"] or 0) / min_cell_size).bit_length()
    cell_sizes = [min_cell_size * 2**level for level in range(max_level + 1)]
    search_areas, search_metrics = materialize_and_measure(
        _compute_search_areas(sites, cell_sizes, k),
        F.collect_set("side").alias("sides"),
    )

    neighbour_sites = _assign_grid_cells(sites, search_metrics["sides"]).selectExpr(
        "cell", "x AS x2", "y AS y2", "members"
    )
    candidates = (
        search_areas.withColumn("column", F.explode(_cells_within_radius("x")))
        .withColumn("row", F.explode(_cells_within_radius("y")))
        .withColumn("cell", F.xxhash64("side", "column", "row"))
        # Force a sort-merge join: size estimates ignore generators, so Spark could wrongly
        # broadcast either side.
        .join(neighbour_sites.hint("merge"), "cell")
        .withColumn(
            "distance", F.expr("sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2))")
        )
        .filter("distance <= reach")
        .select(
            *_COORDINATE_COLUMNS, "distance", F.explode("members").alias("neighbour")
        )
    )
    nearest_per_site = (
        top_k_per_group(
            candidates, _COORDINATE_COLUMNS, ["distance", "neighbour"], k + 1
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    exclude_self_expr = (
        f"slice(filter(nearest, other -> other.neighbour <> id), 1, {k})"
    )
    return (
        lookup_join(points, nearest_per_site, _COORDINATE_COLUMNS, "inner")
        .selectExpr("id", f"posexplode({exclude_self_expr}) AS (index, other)")
        .selectExpr("id", "index + 1 AS place", "other.neighbour", "other.distance")
    )


def _assign_grid_cells(sites: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Return one row per site and grid level, with the hash of the cell containing the site."""
    cell_size = F.explode(F.lit(sorted(cell_sizes)).cast("array<double>"))
    return sites.withColumn("side", cell_size).selectExpr(
        "*", "xxhash64(side, floor(x / side), floor(y / side)) AS cell"
    )


def _compute_search_areas(
    sites: DataFrame, cell_sizes: list[float], k: int
) -> DataFrame:
    """Compute each site's search grid and the radius (``reach``) that bounds its neighbours."""
    cells = _assign_grid_cells(sites, cell_sizes)
    eligible_cells = (
        cells.groupBy("cell", "side")
        .agg(F.sum(F.size("members")).alias("points"))
        .filter((F.col("points") > k) | (F.col("side") == cell_sizes[-1]))
    )

    def distance_to_far_edge(axis: str) -> Column:
        return F.expr(f"greatest({axis} % side, side - {axis} % side)")

    return (
        lookup_join(cells, eligible_cells, ["cell"], "left_semi")
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min("side").alias("side"))
        .withColumn(
            "reach",
            F.hypot(distance_to_far_edge("x"), distance_to_far_edge("y"))
            * _ROUNDING_TOLERANCE_FACTOR,
        )
    )


def _cells_within_radius(axis: str) -> Column:
    return F.expr(
        f"sequence(floor(({axis} - reach) / side), floor(({axis} + reach) / side))"
    )
