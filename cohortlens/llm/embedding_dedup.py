"""Near-duplicate embeddings by an exact metric range join.

For vectors of length one, a cosine of at least c is a distance of at most
``r = sqrt(2 - 2c)``, and distances obey the triangle inequality.

1. Equal vectors become one, with their number as its weight.
2. Vectors are compared with those of their own size.  Of each size that fills
   more than one cell, a few vectors serve as pivots; each vector's home is the cell of its nearest
   pivot.  It can only be within r of a vector in another cell if it lies within
   r of the plane between the two pivots, so only then is a copy sent there.
3. Every cell, cut into tiles of bounded size, compares its own vectors with
   each other and with the copies it was sent, which stream past it.

Where vectors point in all directions evenly, most lie near most planes and the
work grows with the square of their number; where they are clustered, cells
are nearly independent.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import Forest, connected_components
from cohortlens.session import materialize

MOST_PIVOTS = 1024


def _unit(vector: list | None) -> bytes | None:
    """The vector at length one, in double precision; ``None`` if it has no direction."""
    if vector is None or any(x is None for x in vector):
        return None
    found = np.array(vector, dtype=np.float64)
    if not np.isfinite(found).all() or not found.any():
        return None
    found /= np.abs(found).max()  # so that no square is out of range
    return (found / np.linalg.norm(found)).tobytes()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [_unit(v) for v in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())],
                                         names=["vec_id", "unit"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Up to 1000 rows at a time whose vectors have one size, after that size in bytes."""
    for whole in batches:
        sizes = pc.binary_length(whole.column("unit"))
        for size in pc.unique(sizes).to_pylist():
            same = whole.filter(pc.equal(sizes, size))
            for begin in range(0, same.num_rows, 1000):
                yield size, same.slice(begin, 1000)


def _cells(pivots: dict[int, np.ndarray]):
    """Size and cell of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            cell = (_matrix(batch.column("unit")) @ pivots[size].T).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), size)), pa.array(cell)], names=["size", "cell"])
    return run


def _place(pivots: dict[int, np.ndarray], tiles: dict[int, np.ndarray], firsts: dict[int, int], radius: float):
    """Rows of each vector: one for its home tile, one for each later tile it may have a partner in.

    ``tiles`` has the number of tiles of each cell and ``firsts`` the first tile of each size; a size
    without pivots is one tile.
    """
    # The norm of the difference is exact even for pivots that almost coincide.
    apart = {size: np.stack([np.linalg.norm(of - p, axis=1) for p in of]) for size, of in pivots.items()}

    def reached(size: int, vectors: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and tile of each copy, and the home tile of each row, counted from the first tile of the size."""
        every = np.arange(len(node))
        if size not in pivots:
            return every, np.zeros_like(every), np.zeros_like(every)
        count = tiles[size]
        near = vectors @ pivots[size].T
        cell = near.argmax(1)
        home = (np.cumsum(count) - count)[cell] + node % count[cell]
        # Distance to the plane between the own pivot and each other one, times that between the two.
        # The last term is for the rounding of products, which counts where pivots almost coincide.
        reach = near[every, cell][:, None] - near <= (radius + 1e-9) * apart[size][cell] + 1e-12
        reach[every, cell] = True
        cell_of = np.repeat(np.arange(len(count)), count)
        return *np.nonzero(reach[:, cell_of] & (np.arange(len(cell_of)) >= home[:, None])), home

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            row, tile, home = reached(size, _matrix(batch.column("unit")), np.asarray(batch.column("node")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile + firsts[size]), pa.array(home[row] == tile),
                 *(batch.column(c).take(pa.array(row)) for c in ("node", "weight", "unit"))],
                names=["tile", "home", "node", "weight", "unit"])
    return run


def _compare(cosine: float):
    """Partners of each vector in a tile; homes arrive before visitors, tile by tile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, homes, forest, links = None, None, None, None

        def rows(nodes: np.ndarray, partners: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
            some = partners > 0
            return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(partners[some]), pa.array(roots[some])],
                                              names=["node", "partners", "root"])

        def close() -> Iterator[pa.RecordBatch]:
            if homes is not None and len(homes[0]):
                yield rows(homes[0], links, homes[0][forest.roots(np.arange(len(links)))])

        for whole in batches:
            tiles = np.asarray(whole.column("tile"))
            cuts = np.flatnonzero(np.diff(tiles)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(tiles)]):
                for at in range(begin, end, 1024):
                    batch = whole.slice(at, min(1024, end - at))
                    if not batch.num_rows:
                        continue
                    if tiles[at] != tile:
                        yield from close()
                        tile, homes, forest, links = tiles[at], None, None, None
                    for kind in (True, False):
                        part = batch.filter(pc.equal(batch.column("home"), kind))
                        if not part.num_rows:
                            continue
                        nodes, weights = (np.asarray(part.column(c)) for c in ("node", "weight"))
                        vectors = _matrix(part.column("unit"))
                        known = len(homes[0]) if homes else 0
                        if kind:  # joins the tile, after a comparison with those already there and its own kind
                            homes = [np.concatenate([h, n]) for h, n in zip(homes, (nodes, weights, vectors))] \
                                if homes else [nodes, weights, vectors]
                            grown = Forest(len(homes[0]))
                            if forest:
                                grown.parent[:known] = forest.parent
                            forest = grown
                            links = np.concatenate([links if links is not None else np.zeros(0, np.int64),
                                                    np.zeros(len(nodes), np.int64)])
                        if homes is None:
                            continue
                        close_by = vectors @ homes[2].T >= cosine
                        if kind:
                            close_by &= np.arange(len(homes[0])) < known + np.arange(len(nodes))[:, None]
                        row, home = np.nonzero(close_by)
                        links += np.bincount(home, weights[row], len(links)).astype(np.int64)
                        own = np.bincount(row, homes[1][home], len(nodes)).astype(np.int64)
                        if kind:
                            links[known:] += own
                            forest.link(known + row, home)
                        elif len(row):
                            # All homes close to one visitor belong together.
                            lead = np.searchsorted(row, row)
                            forest.link(home[lead], home)
                            roots = np.zeros(len(nodes), dtype=np.int64)
                            roots[row] = homes[0][home]
                            yield rows(nodes, own, roots)
        yield from close()
    return run


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                    cell: int = 4096) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own id).

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing; the others link with vectors that have as many components.
    Rows without an id are left out.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    units = materialize(rows.mapInArrow(_units, "vec_id long, unit binary"), "units")
    distinct = materialize(units.where("unit is not null").groupBy("unit").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")), "distinct-units")
    size = F.octet_length("unit")
    counts = {r.size: r["count"] for r in distinct.groupBy(size.alias("size")).count().collect()}
    if not counts:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    pivots, tiles, firsts, n_tiles = {}, {}, {}, 0
    for n_bytes, n in counts.items():
        if n > cell:
            picked = distinct.where(size == n_bytes).orderBy(F.xxhash64("node")).limit(min(MOST_PIVOTS, -(-n // cell)))
            pivots[n_bytes] = np.stack([np.frombuffer(r.unit, dtype=np.float64) for r in picked.collect()])
            tiles[n_bytes] = np.ones(len(pivots[n_bytes]), dtype=np.int64)
    if pivots:
        for r in (distinct.where(size.isin(*pivots)).select("unit").mapInArrow(_cells(pivots), "size long, cell long")
                  .groupBy("size", "cell").count().collect()):
            tiles[r.size][r.cell] = -(-r["count"] // cell)
    for n_bytes in counts:
        firsts[n_bytes] = n_tiles
        n_tiles += int(tiles[n_bytes].sum()) if n_bytes in tiles else 1
    radius = float(np.sqrt(2 - 2 * cosine))
    found = materialize(
        distinct.mapInArrow(_place(pivots, tiles, firsts, radius), "tile long, home boolean, node long, weight long, unit binary")
        .repartition("tile").sortWithinPartitions("tile", F.desc("home"))
        .mapInArrow(_compare(cosine), "node long, partners long, root long"), "embedding-links")
    component = connected_components(found.select("node", "root"))
    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    known = (distinct.join(partners, "node", "left").join(component, "node", "left")
             .select("unit", (F.coalesce("partners", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return units.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
