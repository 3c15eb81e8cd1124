"""Exact cosine range join of embeddings, partitioned by pivots.

On unit vectors a cosine of at least 0.95 is a distance of at most
sqrt(2 - 2 * 0.95). Every vector lives in the cell of its nearest pivot. A
vector nearer to pivot p than to q has no neighbour across if it is further
than that distance from the plane between them, which follows from its
distances to both. Of two cells with such border vectors, only one is visited by
those of the other. Each cell then compares its residents with one another and
with its visitors, so every linked pair is found once and counts for both
sides. Vectors of different lengths have pivots and cells of their own and are
never compared.

How much that saves depends on the data. Clustered vectors visit few cells;
vectors spread evenly over many dimensions visit most, and the join then
compares nearly all pairs, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.graph import component_labels
from cratedig.sources.kept import keep

MIN_COSINE = 0.95

# Vectors per pivot, pivots of a length at most, and vectors of either side that a task compares at a time.
CELL_VECTORS = 16_384
MAX_PIVOTS = 256
BLOCK_VECTORS = 16_384

# Rounding slack of distances, and of single-precision products that pick pairs for the exact test.
DISTANCE_SLACK = 1e-6
COSINE_SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _assign(pivots: dict[int, np.ndarray], min_cosine: float):
    """Cells of each vector among the pivots of its length; a length without pivots is one cell."""
    reach = np.sqrt(2 - 2 * min_cosine) + DISTANCE_SLACK
    between = {width: np.sqrt(np.maximum(2 - 2 * p @ p.T, 0)) for width, p in pivots.items()}
    schema = pa.schema([
        ("id", pa.int64()), ("copies", pa.int64()), ("width", pa.int32()), ("cell", pa.int32()), ("home", pa.bool_()), ("embedding", pa.list_(pa.float64())),
    ])

    def placed(batch: pa.RecordBatch, width: np.ndarray, cell: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        columns = [batch.column("id"), batch.column("copies"), pa.array(width, pa.int32()), pa.array(cell, pa.int32()), pa.array(home), batch.column("embedding")]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            whole = ~np.isin(widths, list(pivots))
            if whole.any():
                yield placed(batch.filter(pa.array(whole)), widths[whole], np.zeros(whole.sum(), int), np.ones(whole.sum(), bool))
            for width in np.unique(widths[~whole]).tolist():
                alike = batch.filter(pa.array(widths == width))
                square = 2 - 2 * _matrix(alike.column("embedding")) @ pivots[width].T
                home = square.argmin(axis=1)
                # Distance to the plane between the two pivots, times twice the distance of the pivots.
                beyond = square - square[np.arange(len(home)), home][:, None]
                # Pivots that coincide have no distance to scale the slack by.
                row, cell = np.nonzero(beyond <= 2 * reach * between[width][home] + DISTANCE_SLACK)
                # Which of two cells is visited alternates, so that each has about as many visitors.
                visits = (cell == home[row]) | ((cell > home[row]) == ((cell + home[row]) % 2 == 0))
                row, cell = row[visits], cell[visits]
                yield placed(alike.take(pa.array(row)), np.full(len(row), width), cell, cell == home[row])

    return assign


def _compare(min_cosine: float):
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        """Per vector the number of links found here, and links that connect what the block connects."""
        target = table.column("target").to_numpy()
        resident, visitor = (table.filter(pa.array(side)) for side in (target, ~target))
        ids, others = visitor.column("id").to_numpy(), resident.column("id").to_numpy()
        copies_x, copies_y = visitor.column("copies").to_numpy(), resident.column("copies").to_numpy()
        at_home = visitor.column("home").to_numpy()
        links_x, links_y = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
        ends = []
        if len(ids) and len(others):
            x, y = _matrix(visitor.column("embedding")), _matrix(resident.column("embedding"))
            short = y.astype(np.float32).T
            known, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
            label, place_x, place_y = np.arange(len(known)), place[: len(ids)], place[len(ids) :]
            for start in range(0, len(ids), 256):
                row, col = np.nonzero(x[start : start + 256].astype(np.float32) @ short >= min_cosine - COSINE_SLACK)
                row += start
                # Two residents meet from either side; one of the two counts.
                once = ~at_home[row] | (ids[row] < others[col])
                row, col = row[once], col[once]
                exact = np.concatenate([np.einsum("ij,ij->i", x[row[k : k + 100_000]], y[col[k : k + 100_000]]) for k in range(0, max(len(row), 1), 100_000)])
                row, col = row[exact >= min_cosine], col[exact >= min_cosine]
                np.add.at(links_x, row, copies_y[col])
                np.add.at(links_y, col, copies_x[row])
                while len(row):
                    apart = label[place_x[row]] != label[place_y[col]]
                    row, col = row[apart], col[apart]
                    if len(row):
                        a, b = label[place_x[row[0]]], label[place_y[col[0]]]
                        label[label == a] = b
                        ends.append((ids[row[0]], others[col[0]]))
        a, b = np.array(ends, np.int64).reshape(-1, 2).T
        out_id = np.concatenate([ids[links_x > 0], others[links_y > 0], a])
        out_links = np.concatenate([links_x[links_x > 0], links_y[links_y > 0], np.zeros(len(a), np.int64)])
        out_other = pa.chunked_array([pa.nulls(len(out_id) - len(b), pa.int64()), pa.array(b)])
        return pa.Table.from_arrays([pa.chunked_array([out_id]), pa.chunked_array([out_links]), out_other], schema=schema)

    return compare


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: how many others it links with, its component, and whether it is the one to keep.

    ``vectors`` has a unique vec_id and an embedding; other columns are ignored.
    Null vectors, zero vectors and those with a null or non-finite component
    link with nothing. Vectors link only with others of their length. An empty
    table gives an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0)
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors group together.
    sound = vectors.select("vec_id", value.alias("embedding")).where(finite).select("vec_id", F.transform("embedding", lambda v: v + 0.0).alias("embedding"))
    classes = keep(spark, sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    # Only lengths with more vectors than a cell holds need pivots, so there are few of them.
    lengths = classes.groupBy(F.size("embedding").alias("width")).count().where(F.col("count") > CELL_VECTORS).collect()
    pivots = {}
    for width, count in lengths:
        alike = classes.where(F.size("embedding") == width)
        chosen = alike.orderBy(F.xxhash64("id"), "id").select("embedding").limit(min(MAX_PIVOTS, -(-count // CELL_VECTORS))).collect()
        pivots[width] = _unit(np.array([r.embedding for r in chosen]))
    placed = keep(
        spark,
        classes.select("id", "copies", "embedding").mapInArrow(
            _assign(pivots, min_cosine), "id bigint, copies bigint, width int, cell int, home boolean, embedding array<double>"
        ),
        "vector-cells",
    )
    # Residents and visitors of large cells are cut into blocks, and every block of one meets every block of the other.
    blocks_of = lambda rows: F.ceil(rows / BLOCK_VECTORS).cast("int")
    blocks = placed.groupBy("width", "cell").agg(blocks_of(F.count_if("home")).alias("resident_blocks"), blocks_of(F.count("*")).alias("visitor_blocks"))
    dealt = placed.join(blocks.where("resident_blocks > 0"), ["width", "cell"])
    own = lambda count: F.pmod(F.hash("id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["width", "cell", "id", "copies", "home", "embedding"]
    residents = dealt.where("home").select(*columns, own("resident_blocks").alias("i"), every("visitor_blocks").alias("j"), F.lit(True).alias("target"))
    visitors = dealt.select(*columns, every("resident_blocks").alias("i"), own("visitor_blocks").alias("j"), F.lit(False).alias("target"))
    compared = residents.union(visitors).groupBy("width", "cell", "i", "j").applyInArrow(_compare(min_cosine), "id bigint, links bigint, other bigint")
    compared = keep(spark, compared, "vector-links")

    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = component_labels(compared.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    described = classes.join(counts, "id", "left").join(grouped.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = sound.join(described, "embedding").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
