"""The smoothed heat surface and hotspots against direct computations."""

import math
import random

from tardy.operators.grid import heat_surface, hotspots
from tardy.plans import serving


def test_surface_equals_a_sum_over_all_stops(spark, data_root):
    rng = random.Random(2)
    points = [(rng.uniform(-85, 85), rng.uniform(-180, 180), rng.uniform(-5, 50)) for _ in range(60)] + [
        (59.9, 10.7, 5.0), (59.9, 10.7, 6.0), (84.9, 179.9, 9.0), (-85.0, -179.9, 9.0), (89.0, 0.0, 7.0), (None, 1.0, 7.0)]
    n = 64  # cells at zoom 2

    def cell(lat, lon):
        r = math.radians(lat)
        return (math.floor((lon + 180) / 360 * n), math.floor((1 - math.log(math.tan(r) + 1 / math.cos(r)) / math.pi) / 2 * n))

    want = {}
    for x in range(n):
        for y in range(n):
            for lat, lon, weight in points[:-2]:
                px, py = cell(lat, lon)
                distance = math.hypot(min(abs(px - x), n - abs(px - x)), py - y)
                if distance < 4 and max(min(abs(px - x), n - abs(px - x)), abs(py - y)) <= 3:
                    want[x, y] = want.get((x, y), 0) + weight * (1 - distance / 4)
    got = {(r.cell_x, r.cell_y): r.weight for r in heat_surface(
        spark.createDataFrame(points, "lat double, lon double, weight double"), zoom=2, radius=3).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[c], want[c], abs_tol=1e-9) for c in want)
    assert serving.heat_surface(spark, f"{data_root}/odd").count() > serving.heat_grid(spark, f"{data_root}/odd").count()


def test_hotspots_equal_a_flood_fill(spark, data_root):
    rng = random.Random(9)
    cells = {(rng.randrange(25), rng.randrange(25)): float(rng.randint(90, 115)) for _ in range(420)}
    cells |= {(40 + i, 40 + (i % 2)): 100.0 for i in range(60)} | {(500, 500): 99.0, (600, 1): 100.0}
    rows = [(x, y, 2, w) for (x, y), w in cells.items()]
    got = {tuple(r) for r in hotspots(spark.createDataFrame(rows, "cell_x int, cell_y int, n_stops long, weight double")).collect()}
    left, want = {c for c, w in cells.items() if w >= 100}, set()
    while left:
        area, edge = set(), [left.pop()]
        while edge:
            x, y = edge.pop()
            area.add((x, y))
            near = {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= near
            edge += near
        top = min(area, key=lambda c: (-cells[c], c))
        want.add((*top, len(area), 2 * len(area), sum(cells[c] for c in area)))
    assert got == want and (40, 40, 60, 120, 6000.0) in got
    assert serving.delay_hotspots(spark, f"{data_root}/sf0.001").count() > 0
