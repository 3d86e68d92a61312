"""Counting and finding rectangles around points, without a row for every pair."""

import random

import numpy as np
import pytest
from weft.functions import plane

POINTS, RECTS = "x bigint, y bigint", "rect_id string, x1 bigint, y1 bigint, x2 bigint, y2 bigint"


def _made_up(seed, n_points, n_rects, extent=300):
    rng = random.Random(seed)
    spots = [(rng.randint(-50, extent + 200), rng.randint(0, extent)) for _ in range(n_points)]
    corners = [(rng.randint(0, extent), rng.randint(0, extent)) for _ in range(n_rects)]
    return spots, [(f"r{i}", x, y, x + rng.randint(0, 30), y + rng.randint(0, 30))
                   for i, (x, y) in enumerate(corners)]


@pytest.mark.parametrize("strip", [plane.STRIP_ENTRIES, 50])
def test_kernels_equal_all_pairs(monkeypatch, strip):
    monkeypatch.setattr(plane, "STRIP_ENTRIES", strip)
    spots, boxes = _made_up(1, 200, 40)
    spots = sorted(set(spots))
    x, y = (np.array(c) for c in zip(*spots))
    sides = [np.array(c) for c in list(zip(*boxes))[1:]]
    inside = [[a <= px <= c and b <= py <= d for _, a, b, c, d in boxes] for px, py in spots]
    assert plane.points_in_boxes(x, y, np.full(len(x), 2), sides).tolist() == [2 * sum(c) for c in zip(*inside)]
    assert plane.first_box_around(x, y, sides).tolist() == [row.index(True) if any(row) else -1 for row in inside]
    want = [min((max(a - px, px - c, 0) ** 2 + max(b - py, py - d, 0) ** 2, i)
                for i, (_, a, b, c, d) in enumerate(boxes)) for px, py in spots]
    nearest, squares = plane.nearest_box(x, y, sides)
    assert list(zip(squares.tolist(), nearest.tolist())) == want
