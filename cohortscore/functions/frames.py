"""Row frame helpers for ordered windows."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def remaining_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.currentRow, Window.unboundedFollowing)


def throughout(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
