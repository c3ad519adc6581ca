import math
import random

import pytest

from skerry.operators.proximity import find_nearest_within
from tests.support import rows, table

SCHEMA = "id BIGINT, lat DOUBLE, lon DOUBLE"


def haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def generate_locations(seed, count):
    """Return lists of valid and invalid (lat, lon) points.

    The valid points include a town-sized cluster, a very dense cluster, points near the
    antimeridian and the North Pole, duplicate coordinates, and one isolated point.
    """
    rng = random.Random(seed)
    points = [(rng.gauss(60, 0.04), rng.gauss(10, 0.08)) for _ in range(count)]
    points += [(rng.gauss(60.03, 1e-4), rng.gauss(10, 1e-4)) for _ in range(count // 4)]
    points += [
        (rng.gauss(0, 0.02), (rng.gauss(180, 0.02) + 180) % 360 - 180)
        for _ in range(count // 10)
    ]
    points += [
        (90 - abs(rng.gauss(0, 0.03)), rng.uniform(-180, 180))
        for _ in range(count // 10)
    ]
    points += [(45.0, 45.0)] * 20 + [(-30.0, float(seed))]
    return points, [(None, 10.0), (91.0, 10.0), (60.0, 370.0), (math.nan, math.nan)]


@pytest.mark.parametrize("crowd", [10_000, 12], ids=["plain grid", "divided cubes"])
def test_nearest_site_and_count_match_brute_force(spark, crowd):
    (probes, invalid_points), (sites, _) = generate_locations(
        1, 120
    ), generate_locations(2, 600)
    expected = []
    for probe_id, probe in enumerate(probes):
        neighbors = [
            (distance, site_id)
            for site_id, site in enumerate(sites)
            if (distance := haversine_km(probe, site)) <= 5
        ]
        distance, site_id = min(neighbors, default=(None, None))
        expected.append((probe_id, site_id, pytest.approx(distance), len(neighbors)))
    expected += [
        (probe_id, None, None, 0)
        for probe_id, _ in enumerate(invalid_points, start=len(probes))
    ]

    def make_points_df(points):
        return table(
            spark,
            SCHEMA,
            [
                (point_id, *point)
                for point_id, point in enumerate(points + invalid_points)
            ],
        )

    result_df = find_nearest_within(
        make_points_df(probes), make_points_df(sites), 5.0, crowd
    )
    assert rows(result_df, "id", "nearest_id", "distance_km", "nearby") == expected
