"""Contingency matrices in long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def complete_matrix(cells: DataFrame, row: str, col: str, value: str,
                    fill: Column | None = None) -> DataFrame:
    """Every (row, col) pair of observed row and column values, missing cells filled.

    This is a pivot kept in long form.  The distinct row labels are paired with
    the distinct column labels, which gives exactly the matrix asked for, and
    the observed cells are joined on.  Missing cells get ``fill`` (null by
    default).  The cells are read three times (both label lists, observed
    cells), so they are written once first.
    """
    cells = materialize(cells.select(row, col, value), "matrix_cells")
    grid = cells.select(row).distinct().crossJoin(cells.select(col).distinct())
    out = grid.join(cells, [row, col], "left")
    if fill is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), fill))
    return out.select(row, col, value)
