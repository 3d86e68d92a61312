"""Grid-cell expressions for the density grid.

The plane ``[0, extent]^2`` is cut into square cells of ``cell_size``;
``side = extent // cell_size`` cells per row.  Cells are numbered from 1,
row by row from the top left: ``cell = (side - 1 - r) * side + c + 1`` where
``c`` and ``r`` are the column and row counted from the bottom left.  A point
on the far edge (coordinate equal to ``extent``) belongs to the last cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight neighbour offsets (row step, column step) around a cell.
NEIGHBOUR_OFFSETS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def in_extent(x: Column, y: Column, extent: int) -> Column:
    return (x >= 0) & (x <= extent) & (y >= 0) & (y <= extent)


def grid_column(v: Column, cell_size: int, side: int) -> Column:
    return F.least(F.floor(v / F.lit(cell_size)), F.lit(side - 1)).cast("int")


def cell_number(c: Column, r: Column, side: int) -> Column:
    return ((F.lit(side - 1) - r) * F.lit(side) + c + F.lit(1)).cast("int")


def cell_of(x: Column, y: Column, cell_size: int, extent: int) -> Column:
    side = extent // cell_size
    return cell_number(grid_column(x, cell_size, side), grid_column(y, cell_size, side), side)


def cell_col(cell: Column, side: int) -> Column:
    return ((cell - 1) % side).cast("int")


def cell_row(cell: Column, side: int) -> Column:
    return (F.lit(side - 1) - F.floor((cell - 1) / side)).cast("int")


def neighbour_count(cell: Column, side: int) -> Column:
    """3 at a corner, 5 on an edge, 8 inside."""
    c, r = cell_col(cell, side), cell_row(cell, side)
    spans_c = F.when((c == 0) | (c == side - 1), 2).otherwise(3)
    spans_r = F.when((r == 0) | (r == side - 1), 2).otherwise(3)
    return spans_c * spans_r - 1


def neighbours(cell: Column, side: int) -> Column:
    """Array of the neighbour cell numbers that lie on the grid."""
    c, r = cell_col(cell, side), cell_row(cell, side)
    candidates = [F.when((c + dc >= 0) & (c + dc < side) & (r + dr >= 0) & (r + dr < side),
                         cell_number(c + dc, r + dr, side))
                  for dr, dc in NEIGHBOUR_OFFSETS]
    return F.filter(F.array(*candidates), lambda v: v.isNotNull())
