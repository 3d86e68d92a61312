"""Points and rectangles of one tile of the plane, matched without forming all pairs.

The tile's points become an array over their distinct x and y values.  Rectangles are then
counted or painted on that array, so the work grows with the points and the rectangles, not
with the pairs.  Large tiles are worked off in strips of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STRIP_ENTRIES = 1 << 22


def _strips(x: np.ndarray, y: np.ndarray, boxes: list[np.ndarray]) -> Iterator[tuple]:
    """Strips of the array: its shape, the points in it with their places, and each box's ranges."""
    xs, column = np.unique(x, return_inverse=True)
    ys, row = np.unique(y, return_inverse=True)
    x1, y1, x2, y2 = boxes
    left, right = np.searchsorted(xs, x1), np.searchsorted(xs, x2, "right")
    low, high = np.searchsorted(ys, y1), np.searchsorted(ys, y2, "right")
    width = max(1, STRIP_ENTRIES // max(1, len(ys)))
    for start in range(0, len(xs), width):
        end = min(start + width, len(xs))
        inside = np.flatnonzero((column >= start) & (column < end))
        yield ((end - start, len(ys)), inside, column[inside] - start, row[inside],
               np.clip(left, start, end) - start, np.clip(right, start, end) - start, low, high)


def points_in_boxes(x: np.ndarray, y: np.ndarray, n: np.ndarray, boxes: list[np.ndarray]) -> np.ndarray:
    """For each box ``x1, y1, x2, y2``, edges included, the sum of ``n`` over the points inside.

    No two points may share a place.
    """
    found = np.zeros(len(boxes[0]), np.int64)
    for (width, height), inside, column, row, left, right, low, high in _strips(x, y, boxes):
        sums = np.zeros((width + 1, height + 1), np.int64)
        sums[column + 1, row + 1] = n[inside]
        sums = sums.cumsum(0).cumsum(1)
        found += sums[right, high] - sums[left, high] - sums[right, low] + sums[left, low]
    return found


def first_box_around(x: np.ndarray, y: np.ndarray, boxes: list[np.ndarray]) -> np.ndarray:
    """For each point, the position of the first box that holds it, edges included, or -1."""
    first = np.full(len(x), -1, np.int64)
    for shape, inside, column, row, left, right, low, high in _strips(x, y, boxes):
        painted = np.full(shape, -1, np.int64)
        for i in np.flatnonzero((left < right) & (low < high))[::-1]:  # the first one is painted last
            painted[left[i]:right[i], low[i]:high[i]] = i
        first[inside] = painted[column, row]
    return first


def nearest_box(x: np.ndarray, y: np.ndarray, boxes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the position of the nearest box and the squared distance; ties go to the first box.

    Points are taken in small neighbourhoods.  A box farther from all of a neighbourhood than
    another one is from any point of it can't be the nearest there.
    """
    x, y, (x1, y1, x2, y2) = x.astype(float), y.astype(float), [b.astype(float) for b in boxes]
    nearest, squares = np.zeros(len(x), np.int64), np.zeros(len(x))
    order = np.lexsort((y, np.floor(x / (np.ptp(x) / 16 + 1))))
    for chunk in np.array_split(order, -(-len(order) // 128)):
        px, py = x[chunk], y[chunk]
        left, right, low, high = px.min(), px.max(), py.min(), py.max()
        least = _square(x1 - right, left - x2, y1 - high, low - y2)
        near = np.flatnonzero(least <= _square(x1 - left, right - x2, y1 - low, high - y2).min())
        for start in range(0, len(chunk), max(1, STRIP_ENTRIES // len(near))):
            part = slice(start, start + max(1, STRIP_ENTRIES // len(near)))
            qx, qy = px[part, None], py[part, None]
            found = _square(x1[near] - qx, qx - x2[near], y1[near] - qy, qy - y2[near])
            best = found.argmin(1)
            nearest[chunk[part]], squares[chunk[part]] = near[best], found[np.arange(len(best)), best]
    return nearest, squares


def _square(left: np.ndarray, right: np.ndarray, below: np.ndarray, above: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(left, right), 0) ** 2 + np.maximum(np.maximum(below, above), 0) ** 2
