"""Figures with text, drawn as SVG by string expressions.

Every row draws its own part, and the parts are joined page by page, so a figure of any length
needs no plotting library and never meets one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive

_SVG_TEMPLATE = '<svg xmlns="http://www.w3.org/2000/svg" viewBox="%d %d %d %d" font-family="sans-serif">\n%s\n</svg>\n'

# Sizes in pixels.
_MARGIN = 160
_BAR_PITCH = 24
_BAR_WIDTH = 18
_CHART_HEIGHT = 400
_CELL_PITCH = 300
_IMAGE_SIZE = 256
_FONT_SIZE = 12

# So many letters of full size fit above a picture.
_MAX_FULL_SIZE_CHARS = 48


def draw_bar_charts(bars: DataFrame, bars_per_page: int) -> DataFrame:
    """A bar chart of ``captions`` per ``label`` in the order of ``bar_position``: one ``svg`` per ``page``.

    All pages share one scale.
    """
    require_positive(bars_per_page=bars_per_page)
    tallest = bars.agg(F.max("captions")).first()[0]
    left = (F.col("bar_position") - 1) % bars_per_page * _BAR_PITCH
    height = F.col("captions") / F.lit(tallest) * _CHART_HEIGHT
    bar = F.format_string(
        f'<rect x="%d" y="%.2f" width="{_BAR_WIDTH}" height="%.2f" fill="#3b6fb6"/>',
        left,
        _CHART_HEIGHT - height,
        height,
    )
    middle = left + 2 * _BAR_WIDTH // 3
    count = _svg_text(
        F.col("captions").cast("string"),
        middle,
        _CHART_HEIGHT - height - 4,
        "start",
        -90,
    )
    label = _svg_text(F.col("label"), middle, F.lit(_CHART_HEIGHT + 12), "end", -45)
    parts = bars.select(
        F.expr(f"(bar_position - 1) DIV {bars_per_page}").alias("page"),
        F.concat(bar, count, label).alias("part"),
        (left + _BAR_PITCH).alias("right"),
        F.lit(_CHART_HEIGHT).alias("bottom"),
    )
    return _assemble_svg_pages(parts, ["page"])


def draw_grids(
    cells: DataFrame, sheet: Sequence[str], picture_file: Column, page_size: int
) -> DataFrame:
    """One captioned ``svg`` per ``sheet``, ``page_row`` and ``page_col``, which shows picture files beside it.

    Rows and columns get their ``row_label`` and ``col_title`` where the layout has them; otherwise
    every picture is titled with its prompt. Pointing at a picture always shows its prompt.
    """
    require_positive(page_size=page_size)
    left, top = (
        F.col(index) % page_size * _CELL_PITCH for index in ("col_idx", "row_idx")
    )
    picture = F.format_string(
        f'<image x="%d" y="%d" width="{_IMAGE_SIZE}" height="{_IMAGE_SIZE}" href="%s"><title>%s</title></image>',
        left,
        top,
        F.url_encode(picture_file),
        _escape_xml(F.col("prompt")),
    )
    has_axes = "col_title" in cells.columns
    if has_axes:
        cells = _repeat_caption_per_page(
            cells, [*sheet, "col_idx"], "col_title", F.col("row_idx") % page_size == 0
        )
        cells = _repeat_caption_per_page(
            cells, [*sheet, "row_idx"], "row_label", F.col("col_idx") % page_size == 0
        )
    captions = [
        _svg_text(
            F.col("col_title" if has_axes else "prompt"),
            left + _IMAGE_SIZE // 2,
            top - 8,
            "middle",
            0,
        )
    ]
    if has_axes:
        captions.append(
            _svg_text(
                F.col("row_label"), left - 8, top + _IMAGE_SIZE // 2, "middle", -90
            )
        )
    parts = cells.filter(F.col("prompt").isNotNull()).select(
        *sheet,
        F.expr(f"row_idx DIV {page_size}").alias("page_row"),
        F.expr(f"col_idx DIV {page_size}").alias("page_col"),
        F.concat_ws("", picture, *captions).alias("part"),
        (left + _IMAGE_SIZE).alias("right"),
        (top + _IMAGE_SIZE).alias("bottom"),
    )
    return _assemble_svg_pages(parts, [*sheet, "page_row", "page_col"])


def _repeat_caption_per_page(
    cells: DataFrame, line: list[str], caption: str, opens_page: Column
) -> DataFrame:
    """Repeat the caption of a row or column wherever it enters a new page."""
    captions = cells.dropna(subset=caption).select(*line, caption)
    return (
        cells.drop(caption)
        .join(captions, line, "left")
        .withColumn(caption, F.when(opens_page, F.col(caption)))
    )


def _assemble_svg_pages(parts: DataFrame, page: Sequence[str]) -> DataFrame:
    """One document per page, with a margin around the ``right`` and ``bottom`` that its parts reach."""
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("bottom", "right", "part")))["part"], "\n"
    )
    box = [
        F.lit(-_MARGIN),
        F.lit(-_MARGIN // 2),
        F.max("right") + 2 * _MARGIN,
        F.max("bottom") + 3 * _MARGIN // 2,
    ]
    return parts.groupBy(*page).agg(
        F.format_string(_SVG_TEMPLATE, *box, body).cast("binary").alias("svg")
    )


def _svg_text(text: Column, x: Column, y: Column, anchor: str, degrees: int) -> Column:
    """A text element, in smaller letters if it is long; null for a null text."""
    element = f'<text transform="translate(%d %d) rotate({degrees})" text-anchor="{anchor}" font-size="%.1f">%s</text>'
    size = (
        _FONT_SIZE
        * _MAX_FULL_SIZE_CHARS
        / F.greatest(F.length(text), F.lit(_MAX_FULL_SIZE_CHARS))
    )
    return F.when(
        text.isNotNull(),
        F.format_string(
            element, x.cast("long"), y.cast("long"), size, _escape_xml(text)
        ),
    )


def _escape_xml(text: Column) -> Column:
    """A text as XML content; characters that XML forbids become spaces."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"[\x00-\x1F\uFFFE\uFFFF]", " ")
