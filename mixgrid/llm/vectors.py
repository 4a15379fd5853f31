"""Exact top-k inner products by length-bucketed retrieval.

Vectors are grouped by length. The best products with the longest vectors give each query a
threshold; a group then asks for a cosine of at least threshold / (query length x longest vector).
Groups that would need more than 1 are never met. In the others each query is pruned by length or
by its largest coordinate, whichever leaves fewer vectors, before products are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.llm.batches import key_runs
from mixgrid.llm.storage import stored

BLOCK = 4096
QUERY_BLOCK = 1024
STEP = np.log(1.05)


def quantise(vectors: DataFrame, scale: float = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, dim, norm, band, data)``: components as ``floor(scale * x)``, packed as 64-bit integers.

    Null ids or vectors, and vectors with a null or non-finite component, take no part. ``band`` numbers
    lengths in steps of five percent.
    """

    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("vec_id", "dim", "norm", "band", "data")}
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if not np.isfinite(x).all():  # a null component arrives as NaN
                    continue
                q = np.floor(scale * x)
                norm = float(np.sqrt((q * q).sum()))
                band = int(np.floor(np.log(norm) / STEP)) if norm else -1
                for name, value in zip(out, (i, len(q), norm, band, q.astype(np.int64).tobytes())):
                    out[name].append(value)
            types = (pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_pydict({k: pa.array(v, t) for (k, v), t in zip(out.items(), types)})

    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
    return rows.select(F.col(key).cast("long"), vector).mapInArrow(run, "vec_id long, dim int, norm double, band int, data binary")


def _matrix(table: pa.Table) -> np.ndarray:
    data = b"".join(table["data"].to_pylist())
    exact = np.frombuffer(data, np.int64).reshape(table.num_rows, -1)
    # Doubles hold these products exactly below 2^53; beyond that, integers are multiplied.
    large = exact.size and float(np.abs(exact).max()) ** 2 * exact.shape[1] >= 2 ** 53
    return exact if large else exact.astype(np.float64)


def _best_in_block(table: pa.Table, k: int) -> dict:
    """The ``k`` best products of every query of one block with the vectors of one block."""
    is_query = table["query"].to_numpy()
    queries, rows = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
    rows = rows.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        x, ids, norms = _matrix(rows), rows["vec_id"].to_numpy(), rows["norm"].to_numpy()
        unit = x / np.maximum(norms, 1e-300)[:, None]
        by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        q = _matrix(queries)
        for one, qid, length, floor in zip(q, *(queries[c].to_pylist() for c in ("vec_id", "norm", "floor"))):
            chosen = slice(None)
            if floor is not None and floor > 0 and length > 0:
                shortest = floor / length * (1 - 1e-12)
                n = int(np.searchsorted(-norms, -shortest, side="right"))
                chosen = slice(0, n)
                cosine = min(1.0, floor / (length * max(norms[0], 1e-300)))
                f = int(np.abs(one).argmax())
                along = float(one[f]) / length
                spread = np.sqrt(max(0.0, (1 - along * along) * (1 - cosine * cosine)))
                if f not in by_coordinate:
                    order = np.argsort(unit[:, f], kind="stable")
                    by_coordinate[f] = order, unit[order, f]
                order, values = by_coordinate[f]
                # Unit vectors with that cosine have this coordinate within the two bounds (open where it is reached).
                high = np.inf if along >= cosine else along * cosine + spread + 1e-9
                low = -np.inf if -along >= cosine else along * cosine - spread - 1e-9
                a, b = np.searchsorted(values, [low, high], side="left")
                if (b - a) * 4 < n:  # gathering scattered rows costs more than reading them in order
                    chosen = np.sort(order[a:b])
            scores = x[chosen] @ one
            mine = ids[chosen]
            keep = mine != qid
            if floor is not None:
                keep &= scores >= floor
            scores, mine = scores[keep], mine[keep]
            if len(scores) > k:
                near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                scores, mine = scores[near], mine[near]
            best = np.lexsort((mine, -scores))[:k]
            out["query_id"] += [qid] * len(best)
            out["vec_id"] += mine[best].tolist()
            out["score"] += scores[best].astype(np.int64).tolist()
    return {name: pa.array(v, pa.int64()) for name, v in out.items()}


def _products(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    def run(batches):
        for table in key_runs(batches, keys, at_least=2):
            yield pa.RecordBatch.from_pydict(_best_in_block(table, k))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest integer inner products of every query with other rows.

    ``is_query`` is a condition on column ``vec_id``. Ties go to the smaller id; a query with fewer
    candidates gets them all. Vectors are only compared with those of their own dimension. A repeated id counts once.
    """
    rows = stored(quantise(vectors, scale, key, vector).dropDuplicates(["vec_id"]))
    # Length bands number a few thousand at most, whatever the number of vectors.
    bands = rows.groupBy("dim", "band").agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest"),
                                            F.sum(is_query.cast("long")).alias("q")).orderBy("dim", F.desc("band")).collect()
    if not bands:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score")
    spark = rows.sparkSession
    blocks = spark.createDataFrame([(b["dim"], b["band"], -(-b["n"] // BLOCK), b["longest"]) for b in bands],
                                   "dim int, band int, blocks int, longest double")
    queries_of = {d: sum(b["q"] for b in bands if b["dim"] == d) for d in {b["dim"] for b in bands}}
    parts = F.create_map(*[F.lit(x) for d, n in queries_of.items() for x in (d, max(1, -(-n // QUERY_BLOCK)))])
    part = F.pmod(F.xxhash64("vec_id"), parts[F.col("dim")]).cast("int")
    placed = (rows.join(F.broadcast(blocks), ["dim", "band"])
              .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks")).cast("int")))
    asked = rows.where(is_query).withColumn("part", part)
    columns = ["dim", "band", "block", "part", "vec_id", "norm", "data", "query", "floor"]
    keys = columns[:4]

    def meet(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        every = candidates.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("dim")] - 1)))
        return (queries.withColumn("query", F.lit(True)).select(columns).unionByName(
            every.withColumn("query", F.lit(False)).withColumn("floor", F.lit(None).cast("double")).select(columns)))

    # First the longest vectors alone: their k-th best product is a floor for the query's result.
    first = {}
    for b in bands:
        if b["dim"] not in first and b["n"] > k:
            first[b["dim"]] = b["band"]
    top = spark.createDataFrame(list(first.items()) or [(-1, 0)], "dim int, band int")
    start = meet(asked.drop("band").join(F.broadcast(top), "dim").withColumn("block", F.lit(0))
                 .withColumn("floor", F.lit(None).cast("double")),
                 placed.join(F.broadcast(top), ["dim", "band"]).where("block = 0"))
    floors = (_products(start, keys, k).groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.min("score").cast("double").alias("floor"), F.count(F.lit(1)).alias("n"))
              .select("vec_id", F.when(F.col("n") >= k, F.col("floor")).alias("floor")))
    wanted = (asked.drop("band").join(stored(floors), "vec_id", "left").join(F.broadcast(blocks), "dim")
              .where(F.col("floor").isNull() | (F.col("norm") * F.col("longest") * (1 + 1e-12) >= F.col("floor")))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    best = _products(meet(wanted, placed), keys, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
