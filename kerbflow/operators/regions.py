"""Connected-component labelling for cells on a grid.

Regions are first labelled within small tiles, then merged across progressively larger tiles. Each
task therefore processes one small tile, or only the border edges within a larger one. The number
of passes depends on the extent of the grid, not on the longest path between cells.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.storage import materialize

# Log2 of the tile side lengths. Each side is 8 times the previous; the largest covers the grid.
TILE_BITS = (6, 9, 12, 15, 18, 21, 24, 27, 30)
_GRID_BITS = TILE_BITS[-1]
_ORIGIN = 1 << (_GRID_BITS - 1)
_ROW_STRIDE = 1 << _GRID_BITS

# Cell ID offsets of the east, north-west, north and north-east neighbours.
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def _grid_row(cell_col: str) -> Column:
    return F.shiftright(cell_col, _GRID_BITS)


def _grid_column(cell_col: str) -> Column:
    return F.col(cell_col).bitwiseAND(_ROW_STRIDE - 1)


def _merge_within_tiles(edges: DataFrame, bits: int) -> DataFrame:
    """Map each non-root label to the smallest label connected to it within its tile."""

    def union_find(tile: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find_root(label: int) -> int:
            while label in parent:
                parent[label] = parent.get(parent[label], parent[label])
                label = parent[label]
            return label

        for edge in zip(tile["left"].tolist(), tile["right"].tolist()):
            smaller, larger = sorted(map(find_root, edge))
            if smaller != larger:
                parent[larger] = smaller
        labels = list(parent)
        return pd.DataFrame(
            {"label": labels, "merged": list(map(find_root, labels))}, dtype="int64"
        )

    tiled_edges = edges.select(
        F.shiftright(_grid_row("cell"), bits).alias("tile_row"),
        F.shiftright(_grid_column("cell"), bits).alias("tile_column"),
        "left",
        "right",
    )
    return tiled_edges.groupBy("tile_row", "tile_column").applyInPandas(
        union_find, "label bigint, merged bigint"
    )


def _relabel(df: DataFrame, label_col: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("label", label_col), label_col, "left")
    return joined.withColumn(label_col, F.coalesce("merged", label_col)).drop("merged")


def _links(cells: DataFrame) -> DataFrame:
    """Return edges between adjacent cells, with the size of the smallest tile containing both."""
    offsets = cells.select(
        F.col("region").alias("left"), F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidates = offsets.select("left", (F.col("left") + F.col("col")).alias("right"))
    edges = candidates.join(
        cells.select(F.col("region").alias("right")), "right", "left_semi"
    )
    max_xor = F.greatest(
        _grid_row("left").bitwiseXOR(_grid_row("right")),
        _grid_column("left").bitwiseXOR(_grid_column("right")),
    )
    tile_bits = F.coalesce(*(F.when(max_xor < (1 << bits), bits) for bits in TILE_BITS))
    return edges.withColumns({"cell": F.col("left"), "tile_bits": tile_bits})


def label_regions(cells: DataFrame) -> DataFrame:
    """Label distinct cells (``y``, ``x``) with their region's ``anchor_y`` and ``anchor_x``.

    Cells that share a side or a corner are in the same region (8-connectivity). A region's anchor
    is its cell with the smallest y, then the smallest x. Coordinates must be within +/-500 million.
    """
    # With row-major IDs, the anchor is the cell with the smallest ID in its region.
    cell_id = (F.col("y").cast("bigint") + _ORIGIN) * _ROW_STRIDE + F.col("x") + _ORIGIN
    labelled = materialize(cells.withColumn("region", cell_id))
    edges = materialize(_links(labelled))

    label_mappings: list[DataFrame] = []
    for (bits,) in sorted(edges.select("tile_bits").distinct().collect()):
        level_edges = edges.where(F.col("tile_bits") == bits)
        for mapping in label_mappings:
            level_edges = _relabel(
                _relabel(level_edges, "left", mapping), "right", mapping
            )
        label_mappings.append(materialize(_merge_within_tiles(level_edges, bits)))
        labelled = _relabel(labelled, "region", label_mappings[-1])

    anchor = {
        "anchor_y": _grid_row("region") - _ORIGIN,
        "anchor_x": _grid_column("region") - _ORIGIN,
    }
    return labelled.withColumns(anchor).drop("region")
