"""Render learning curves as SVG documents for display in a browser or notebook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

_LEFT, _TOP, _WIDTH, _HEIGHT = 70, 40, 500, 300
_COLOURS = {"train": "steelblue", "val": "darkorange"}

_SVG_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" width="600" height="400" \
font-family="sans-serif" font-size="13">
<rect width="600" height="400" fill="white"/>
<rect x="{_LEFT}" y="{_TOP}" width="{_WIDTH}" height="{_HEIGHT}" fill="none" stroke="gray"/>
<text x="{_LEFT}" y="26" font-weight="bold">%s</text>
<text x="480" y="26"><tspan fill="{_COLOURS["train"]}">&#9632;</tspan> train \
<tspan fill="{_COLOURS["val"]}">&#9632;</tspan> val</text>
<text x="{_LEFT - 6}" y="{_TOP + 4}" text-anchor="end">%.4g</text>
<text x="{_LEFT - 6}" y="{_TOP + _HEIGHT + 4}" text-anchor="end">%.4g</text>
<text x="{_LEFT}" y="360" text-anchor="middle">1</text>
<text x="{_LEFT + _WIDTH}" y="360" text-anchor="middle">%d</text>
<text x="{_LEFT + _WIDTH // 2}" y="380" text-anchor="middle">Epoch</text>
%s
</svg>"""


def _svg_polyline(phase: str, colour: str) -> Column:
    def format_point(point: Column) -> Column:
        x_frac = (point["epoch"] - 1) / greatest(col("last_epoch") - 1, lit(1))
        y_frac = try_divide(
            col("high") - point["metric_value"], col("high") - col("low")
        )
        x = _LEFT + _WIDTH * x_frac
        y = _TOP + _HEIGHT * coalesce(y_frac, lit(0.5))
        return format_string("%.1f,%.1f", x, y)

    coords = transform(
        F.filter("points", lambda point: point["phase"] == phase), format_point
    )
    # Repeat the first point so that a single-epoch curve renders as a dot.
    path = concat_ws(" ", get(coords, 0), coords)
    style = f'fill="none" stroke="{colour}" stroke-width="2.5" stroke-linecap="round"'
    return format_string(f'<polyline id="{phase}" {style} points="%s"/>', path)


def render_curve_charts(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Render ``learning_curves`` output as one ``svg`` per run and metric, showing both phases."""
    charts = curves.groupBy(*by, "metric").agg(
        sort_array(collect_list(struct("phase", "epoch", "metric_value"))).alias(
            "points"
        ),
        F.max("epoch").alias("last_epoch"),
        F.min("metric_value").alias("low"),
        F.max("metric_value").alias("high"),
    )
    title = when(col("metric") == "acc", "Accuracy (%)").otherwise("Loss")
    lines = concat_ws(
        "\n", *(_svg_polyline(phase, colour) for phase, colour in _COLOURS.items())
    )
    svg = format_string(_SVG_TEMPLATE, title, "high", "low", "last_epoch", lines)
    return charts.select(
        *by, "metric", size("points").alias("n_points"), svg.alias("svg")
    )
