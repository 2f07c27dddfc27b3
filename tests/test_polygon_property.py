"""Scanline point in polygon against brute-force ray casting on random rings."""

import math
import random

import pytest
from nunatak.operators.polygon import inside_cells


def brute_inside(rings, x, y):
    n = 0
    for ring in rings:
        for k in range(len(ring)):
            (px, py), (qx, qy) = ring[k], ring[(k + 1) % len(ring)]
            if (py > y) != (qy > y) and x < (qx - px) * (y - py) / (qy - py) + px:
                n += 1
    return n % 2 == 1


def star(rng, cx, cy, r0, k):
    # random star-shaped (often concave) ring around a centre
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(k))
    return [(cx + r * math.cos(a), cy + r * math.sin(a)) for a, r in ((a, rng.uniform(0.3 * r0, r0)) for a in angles)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scanline_equals_ray_casting(spark, seed):
    rng = random.Random(seed)
    polys = {}
    for pid in range(3):
        outer = star(rng, rng.uniform(30, 70), rng.uniform(30, 70), rng.uniform(15, 30), rng.randint(5, 40))
        rings = [outer]
        if pid == 0:
            rings.append(star(rng, 50.0, 50.0, 4.0, 6)[::-1])
        polys[pid] = [[(x + 0.013, y + 0.029) for x, y in r] for r in rings]
    edges = []
    for pid, rings in polys.items():
        for ring in rings:
            for k in range(len(ring)):
                (px, py), (qx, qy) = ring[k], ring[(k + 1) % len(ring)]
                edges.append((pid, 0, px, py, qx, qy))
    df = spark.createDataFrame(edges, "poly_id bigint, ring_id int, px double, py double, qx double, qy double")
    got = {(r.poly_id, r.iy, r.ix) for r in inside_cells(df, 0.5, 1.0, 0.5, 1.0).collect()}
    want = {
        (pid, j, i)
        for pid, rings in polys.items()
        for j in range(100)
        for i in range(100)
        if brute_inside(rings, 0.5 + i, 0.5 + j)
    }
    assert got == want
