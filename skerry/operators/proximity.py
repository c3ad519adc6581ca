"""Exact nearest-neighbor search and site counts within a radius, without all-pairs comparisons in dense areas.

Sites are indexed in a 3D grid, and each probe (query point) searches the at most eight cells within its radius. Sparse
cells are compared site by site. Dense cells are recursively subdivided. For the count, subcells entirely within the
radius are added in bulk and only those on the boundary are searched further. For the nearest site, a subcell is pruned
if its minimum distance exceeds the maximum distance of any other subcell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skerry.functions.geo import (
    AXES,
    chord_km,
    great_circle_km,
    is_valid_coordinate,
    length,
    place,
)
from skerry.operators.reshape import union_by_name
from skerry.session import materialize

MAX_SITES_PER_CELL = 256
CELL_SUBDIVISIONS = 4

# A 1 mm tolerance: far larger than the rounding error of any bound, so pruning never decides a borderline case.
MARGIN_KM = 1e-6


def _grid_cell(cell_size: float) -> Column:
    return struct(*[floor(col("site")[axis] / cell_size).alias(axis) for axis in AXES])


def _initial_candidate_cells(
    probes: DataFrame, cell_size: float, chord_radius: float
) -> DataFrame:
    for axis in AXES:
        bounds = (
            floor((col("probe")[axis] + offset) / cell_size)
            for offset in (-chord_radius - MARGIN_KM, chord_radius + MARGIN_KM)
        )
        probes = probes.withColumn(axis, explode(sequence(*bounds)))
    return probes.select("probe", struct(*AXES).alias("cube"))


def _find_sites_in_radius(
    candidate_cells: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the sites within the radius in each candidate cell. Chord distance decides all but borderline cases."""
    probe, site = col("probe"), col("site")
    excess_km = length(probe[axis] - site[axis] for axis in AXES) - chord_km(radius_km)
    in_radius = when(F.abs(excess_km) > MARGIN_KM, excess_km < 0).otherwise(
        great_circle_km(probe, site) <= radius_km
    )
    return candidate_cells.join(sites, "cube").filter(in_radius)


def _find_subcells_in_range(
    candidate_cells: DataFrame, sites: DataFrame, cell_size: float, chord_radius: float
) -> DataFrame:
    """Return each candidate cell's subcells in range, with lower and upper bounds on the distance to their sites."""
    subcells = sites.groupBy("cube", _grid_cell(cell_size).alias("part")).agg(
        F.sum("sites").alias("sites"),
        struct(*[F.min(f"site.{axis}").alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(f"site.{axis}").alias(axis) for axis in AXES]).alias("high"),
    )
    axis_gaps = [
        (col("low")[axis] - col("probe")[axis], col("probe")[axis] - col("high")[axis])
        for axis in AXES
    ]
    min_distance = length(greatest(*gap, lit(0.0)) for gap in axis_gaps) - MARGIN_KM
    max_distance = length(least(*gap) for gap in axis_gaps) + MARGIN_KM
    return (
        candidate_cells.join(subcells, "cube")
        .select(
            "probe",
            col("part").alias("cube"),
            "sites",
            min_distance.alias("near"),
            max_distance.alias("far"),
        )
        .filter(col("near") <= chord_radius)
    )


def find_nearest_within(
    probes: DataFrame,
    sites: DataFrame,
    radius_km: float,
    max_sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add the ``nearest_id``, its ``distance_km`` and the count of ``nearby`` sites to each probe.

    Both tables need ``lat`` and ``lon`` columns. Sites also need an ``id``; ties are broken by the smallest ``id``.
    """
    point = place(col("lat"), col("lon"))
    has_valid_coords = is_valid_coordinate(col("lat"), col("lon"))
    chord_radius = chord_km(radius_km)
    cell_size = 2 * (chord_radius + 2 * MARGIN_KM)
    count_cells = search_cells = _initial_candidate_cells(
        probes.filter(has_valid_coords).select(point.alias("probe")).distinct(),
        cell_size,
        chord_radius,
    )
    sites = (
        sites.filter(has_valid_coords)
        .groupBy(point.alias("site"))
        .agg(F.min("id").alias("id"), count("*").alias("sites"))
    )
    probe_keys = ["probe.lat", "probe.lon"]

    partial_counts, candidates = [], []
    while True:
        sites = materialize(sites.withColumn("cube", _grid_cell(cell_size)))
        dense_cells = (
            sites.groupBy("cube").count().filter(col("count") > max_sites_per_cell)
        )
        is_last_level = cell_size < MARGIN_KM or dense_cells.isEmpty()
        leaf_sites = (
            sites if is_last_level else sites.join(dense_cells, "cube", "left_anti")
        )
        partial_counts.append(_find_sites_in_radius(count_cells, leaf_sites, radius_km))
        candidates.append(_find_sites_in_radius(search_cells, leaf_sites, radius_km))
        if is_last_level:
            break

        sites = sites.join(dense_cells, "cube", "left_semi")
        cell_size = cell_size / CELL_SUBDIVISIONS
        subcells = _find_subcells_in_range(count_cells, sites, cell_size, chord_radius)
        partial_counts.append(subcells.filter(col("far") <= chord_radius))
        count_cells = materialize(
            subcells.filter(col("far") > chord_radius).select("probe", "cube")
        )
        subcells = _find_subcells_in_range(search_cells, sites, cell_size, chord_radius)
        subcells = subcells.withColumn(
            "bound", F.min("far").over(Window.partitionBy(*probe_keys))
        )
        search_cells = materialize(
            subcells.filter(col("near") <= col("bound")).select("probe", "cube")
        )

    best_match = F.min(
        struct(great_circle_km(col("probe"), col("site")).alias("km"), "id")
    )
    nearest = (
        union_by_name(candidates)
        .groupBy(*probe_keys)
        .agg(
            best_match["id"].alias("nearest_id"), best_match["km"].alias("distance_km")
        )
    )
    counts = (
        union_by_name(partial_counts)
        .groupBy(*probe_keys)
        .agg(F.sum("sites").alias("nearby"))
    )
    return (
        probes.join(nearest, ["lat", "lon"], "left")
        .join(counts, ["lat", "lon"], "left")
        .fillna({"nearby": 0})
    )
