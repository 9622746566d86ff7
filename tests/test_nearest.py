"""Nearest municipalities against comparing all pairs. Places are made up for the tests."""

import math
import random

import pytest

from ledgerline import catalog as C
from ledgerline.plans import nearest
from ledgerline.schemas import MUNICIPALITY_DDL


def number(text, limit):
    try:
        value = float((text or "").strip(" ").replace(",", "."))
    except ValueError:
        return None
    return value if abs(value) <= limit else None


def all_pairs(rows):
    points = {}
    for code, lon, lat in rows:
        lon, lat = number(lon, 180), number(lat, 90)
        if code is not None and lon is not None and lat is not None:
            a, b = math.radians(lat), math.radians(lon)
            points[code] = (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))
    found = {}
    for code, p in points.items():
        others = [(round(2 * 6371 * math.asin(min(1, math.dist(p, q) / 2)), 6), other) for other, q in points.items() if other != code]
        if others:
            found[code] = min(others)
    return found


def check(df, rows):
    got = {r.municipality_id: r for r in df.collect()}
    expected = all_pairs(rows)
    assert set(got) == set(expected)
    for code, (distance, other) in expected.items():
        assert got[code].distance_km == pytest.approx(distance, abs=2e-4)
        assert got[code].nearest_id == other, code


def frame(spark, rows):
    return spark.createDataFrame([(c, "05", "x", None, lon, lat) for c, lon, lat in rows], MUNICIPALITY_DDL)


def made_up_places():
    rng = random.Random(9)
    town = lambda i: (f"t{i:03}", f"{-75 + rng.gauss(0, 0.01):.5f}".replace(".", ","), f" {6 + rng.gauss(0, 0.01):.5f} ")
    rows = [town(i) for i in range(120)] + [(f"w{i:02}", f"{rng.uniform(-180, 180):.4f}", f"{rng.uniform(-90, 90):.4f}") for i in range(60)]
    rows += [("m1", "180", "11,5"), ("m2", "-180,0", "11.5"), ("m3", "-179.9", "12"), ("m4", "179.95", "12.0")]
    rows += [("p1", "10", "90"), ("p2", "-170", "+90"), ("p3", "20", "89.9"), ("p4", "-160", "89,95"), ("p5", "0", "-90")]
    rows += [(f"s{i}", "7.5", "-3.25") for i in range(5)]
    return rows + [(None, "1", "1"), ("b1", None, "1"), ("b2", "", "1"), ("b3", "181", "1"), ("b4", "1", "90.1"), ("b5", "1e1", "1"), ("b6", "1", "\t2"), ("b7", "1.", "1")]


def test_equals_all_pairs(spark):
    rows = made_up_places()
    usable = [r for r in rows if not (r[0] or "b").startswith("b")]
    check(nearest.nearest_places(frame(spark, rows).repartition(3)), usable)


@pytest.mark.parametrize("rows", [[], [("a", "1", "1")], [("a", "1", "1"), ("b", "-179", "-1")], [("a", "1", "1"), ("b", "1", "1,0"), ("c", "1", "1.00")]])
def test_few_places(spark, rows):
    check(nearest.nearest_places(frame(spark, rows)), rows)


def test_staged_catalogue(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.municipality_id, r.longitude, r.latitude) for r in C.geo_municipalities(spark, folder).collect()]
    check(C.nearest_municipality(spark, folder), rows)
