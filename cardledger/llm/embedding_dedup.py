"""Near-duplicate vectors with equal labels.

Spherical k-means, fitted on a bounded sample, divides the vectors into cells.
Each vector also visits every cell in which a similar vector may live: if x and
y are similar, y can't be further into its own cell, seen from x's, than their
distance allows.  Cosine products are then computed block by block within cells, so
all pairs at or above the threshold are found.

Equal vectors count as one point while pairs are compared.  Vectors that are null,
zero, or hold null or non-finite components, and those with a null label, link
with nothing; only vectors of equal length are compared.  Rows with a repeated
``vec_id`` are separate vectors.  A null id never names a component, unless its
vectors have no other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ensure_importable
from .components import connected_components, written


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype("f8")
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from evenly spaced rows of the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = 2000, sample_rows: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach) and ``kept``
    (``vec_id`` is its component's id) for every row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).  The number of cells grows with the
    vectors, up to an eighth of the ``sample_rows`` that the centres are fitted on."""
    ensure_importable(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    usable = F.col("label").isNotNull() & F.forall(numbers, fine) & F.exists(numbers, lambda x: x != 0)
    plain = F.transform(numbers, lambda x: x + F.lit(0.0))  # -0.0 equals 0.0
    rows = vectors.select("vec_id", "label", F.when(F.coalesce(usable, F.lit(False)), plain).alias("v"))
    points = written(
        rows.where("v IS NOT NULL")
        .groupBy("label", "v")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
        .select("*", F.size("v").alias("dims"), F.monotonically_increasing_id().alias("point")),
        "vectors",
    )
    # Lengths with few vectors are one cell each and need no centres.
    many = points.groupBy("dims").count().where(F.col("count") >= 8 * block).collect()
    centres = {}
    for dims, total in many:
        sample = points.where(F.col("dims") == dims).select("v").orderBy(F.xxhash64("v")).limit(sample_rows).toPandas()
        cells = int(np.clip(total // (4 * block), 1, max(len(sample) // 8, 1)))
        centres[dims] = _centres(_unit(sample["v"]), cells)
    reach = np.sqrt(2 - 2 * cosine) + 1e-9

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Centres have length 1, so products give their distances.
        apart = {dims: np.sqrt(np.maximum(2 - 2 * c @ c.T, 0)) + 1e-7 for dims, c in centres.items()}
        for frame in frames:
            for dims, group in frame.groupby("dims"):
                if dims not in centres:
                    yield group.assign(cell=0, home=True)
                    continue
                for at in range(0, len(group), 1000):
                    part = group.iloc[at : at + 1000]
                    near = _unit(part["v"]) @ centres[dims].T
                    own = near.argmax(axis=1)
                    visits = near[np.arange(len(part)), own][:, None] - near <= reach * apart[dims][own] + 1e-12
                    row, cell = np.nonzero(visits)
                    yield part.iloc[row].reset_index(drop=True).assign(cell=cell, home=cell == own[row])

    schema = f"label {dict(points.dtypes)['label']}, v array<double>, weight long, dims int, point long, cell int, home boolean"
    placed = written(points.drop("first_id").mapInPandas(assign, schema), "cells")
    # A cell's vectors at home and all its vectors are cut into blocks; every
    # block of the first meets every block of the second in a task of its own.
    key = ["label", "dims", "cell"]
    count = lambda c: F.greatest(F.ceil(c / block), F.lit(1)).cast("int")
    cuts = placed.groupBy(key).agg(count(F.count_if("home")).alias("rows_in"), count(F.count("*")).alias("columns_in"))
    pick = lambda n: F.pmod(F.xxhash64("point"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    both = placed.join(cuts, key)
    first = both.where("home").withColumn("i", pick("rows_in")).withColumn("j", spread("columns_in")).withColumn("asks", F.lit(True))
    second = both.withColumn("j", pick("columns_in")).withColumn("i", spread("rows_in")).withColumn("asks", F.lit(False))
    tasks = first.unionByName(second).select(*key, "i", "j", "asks", "point", "weight", "v")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"point": [], "other": [], "links": []}, dtype="i8")
        a, b = frame[asks], frame[~asks]
        ids, others, weights = a["point"].to_numpy(), b["point"].to_numpy(), b["weight"].to_numpy()
        similar = _unit(a["v"]) @ _unit(b["v"]).T >= cosine
        similar &= ids[:, None] != others[None, :]
        links = similar @ weights
        # One link into each set of rows that already share a neighbour is
        # enough for components: follow rows, then the columns they reach.
        out = [(p, p, n) for p, n in zip(ids, links) if n]
        todo, free = set(np.flatnonzero(links).tolist()), np.ones(len(others), bool)
        while todo:
            start = min(todo)
            found = [start]
            while found:
                row = found.pop()
                todo.discard(row)
                out.append((ids[start], ids[row], 0))
                fresh = np.flatnonzero(similar[row] & free)
                free[fresh] = False
                out += [(ids[start], p, 0) for p in others[fresh]]
                if len(fresh):
                    reached = np.flatnonzero(similar[:, fresh].any(axis=1))
                    more = [r for r in reached.tolist() if r in todo]
                    todo.difference_update(more)
                    found += more
        return pd.DataFrame(out, columns=["point", "other", "links"], dtype="i8")

    found = written(tasks.groupBy(*key, "i", "j").applyInPandas(compare, "point long, other long, links long"), "vector-links")
    linked = connected_components(found.where("point <> other").select(F.col("point").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    resolved = written(
        points.join(links, "point", "left")
        .join(linked, F.col("point") == F.col("node"), "left")
        .select("label", "v", "first_id", "component", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "linked-vectors",
    )
    # Written, so that its size is known: a large component is then no task of its own.
    names = written(resolved.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("name")), "component-names")
    named = resolved.join(names, "component", "left").select("label", "v", "n_links", F.coalesce("name", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
