"""Near copies among embeddings, by spherical k-means and cosines within cells.

Vectors go to the cell of their nearest centre. A pair can lie on both sides of a border.
Then at least one of the two is within half their distance of it, and also visits the other's
cell. In many dimensions few pairs lie straight across a border, so visiting from a fraction
of that depth finds nearly all of them; how deep is a parameter.

Equal vectors of a label are one row with a count before they go to cells, so copies
cost nothing there. A cell is cut into slices, and each task compares two of them, in
double precision. No pair leaves its task: for each vector only the number of its links
goes on, and one link to the first vector of its group there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.components import components, dealt_anew
from ledgerlight.llm.storage import stored
from ledgerlight.session import ship_package

#: Vectors for each centre, and the most centres.
CELL, MAX_CELLS = 4_000, 4_096
#: Vectors that each centre is fitted on, about.
FITTED = 20
#: Vectors in a slice of a cell, about; a task compares two slices.
SLICE = 4_000


def embedding_groups(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label", depth: float = 3.0) -> DataFrame:
    """One row per vector: `id_col`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same label and a cosine of at least
    `min_cosine`. Links within a cell are all found. Those across a border are found if they reach
    no more than `depth` standard deviations of a random direction across it: with 3, the default,
    all but about 3 in 1,000; with infinity, all. `component_id` is the smallest id reachable over links, and the vector
    with that id is kept. Vectors link with nothing if they or their label are null, if
    they are zero, or if a component is null or not finite; vectors of different length are
    never linked. Rows with the same id are one vector if they are equal, else each counts
    and all get the same component. Other columns are ignored."""
    ship_package(vectors.sparkSession)
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"),
                          F.col(label_col).alias("label"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (size > 0) & (size < float("inf")))
              .select("id", F.struct("label", F.size("vector").alias("length")).alias("group"), "vector")
              .withColumn("key", F.xxhash64("group", "vector")))
    unequal = stored(usable.distinct().groupBy("key", "group", "vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "unequal-vectors")
    cells = min(MAX_CELLS, 1 + unequal.count() // CELL)
    sample = unequal.select("key", "vector").orderBy("key").limit(FITTED * cells + 2_000).select("vector").toArrow()
    centres = _centres(sample["vector"].to_pylist(), cells)
    reach = float(np.sqrt(2 - 2 * min_cosine))
    group = "struct<label:{},length:int>".format(dict(rows.dtypes)["label"])
    members = (unequal.mapInArrow(lambda batches: _cells(batches, centres, reach, depth),
                                  f"key long, id long, copies long, group {group}, vector {kind}, cell int, visits array<int>")
               .withColumn("home", F.get("visits", F.lit(0)) == F.col("cell")).withColumn("place", F.xxhash64("group", "cell")).drop("group"))
    slices = lambda n: F.ceil(n / SLICE).cast("int")
    sizes = (members.groupBy(F.col("place").alias("own"))
             .agg(slices(F.count_if("home")).alias("asking"), slices(F.count("*")).alias("asked")).where("asking > 0"))
    slice_of = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    # Vectors at home ask all slices; all vectors are asked by all slices of those at home.
    asks = F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("asked") - 1),
                                             lambda k: F.struct(slice_of("asking").alias("a"), k.alias("b"))))
    told = F.transform(F.sequence(F.lit(0), F.col("asking") - 1), lambda k: F.struct(k.alias("a"), slice_of("asked").alias("b")))
    compared = stored(
        members.join(sizes, dealt_anew("place") == dealt_anew("own"))
        .withColumn("pair", F.explode(F.array_union(F.coalesce(asks, F.array().cast("array<struct<a:int,b:int>>")), told)))
        .select("place", "pair", "key", "id", "copies", "cell", "visits", (F.col("home") & (F.col("pair.a") == slice_of("asking"))).alias("asks"),
                (F.col("pair.b") == slice_of("asked")).alias("asked"), "vector")
        .groupBy("place", "pair").applyInArrow(lambda part: _compare(part, min_cosine),
                                               "key long, id long, n_links long, first long"),
        "vector-links")
    merged = compared.groupBy(F.col("key").alias("own")).agg(F.min("id").alias("first"), F.sum("n_links").alias("n_links"))
    owners = stored(usable.select("id", "key").distinct().join(merged, dealt_anew("key") == dealt_anew("own"))
                    .select("id", "first", "n_links"), "vector-owners")
    groups = components(compared.select("id", "first").union(owners.select("id", "first")))
    links = owners.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = (links.join(groups, dealt_anew("id") == dealt_anew("node"), "left")
             .select(F.col("id").alias("own"), "n_links", "component"))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(found, dealt_anew("id") == dealt_anew("own"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def _centres(sample: list[list[float]], count: int, rounds: int = 8) -> dict[int, np.ndarray]:
    """Centres for vectors of each length."""
    centres = {}
    for length in sorted({len(v) for v in sample}):
        points = _unit(np.array([v for v in sample if len(v) == length]))
        rng = np.random.default_rng(3)
        now = points[rng.choice(len(points), min(count, len(points)), replace=False)]
        for _ in range(rounds):
            nearest = (points @ now.T).argmax(axis=1)
            sums = np.zeros_like(now)
            np.add.at(sums, nearest, points)
            now = _unit(np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, sums, now))
        centres[length] = now
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return _unit(vectors.flatten().to_numpy().astype(np.float64).reshape(-1, length))


def _cells(batches, centres: dict[int, np.ndarray], reach: float, depth: float):
    """Each vector once for its own cell and once for each cell that it visits; `visits` lists
    them all, its own first. A pair x, y is at most `reach` apart. If y's cell is b and x's is a, then
    y (b - a) >= 0 >= x (b - a), and the two differ by at most `reach` times the distance of b and a,
    usually by far less. The smaller of them is at most half of it."""
    for batch in batches:
        lengths = batch["group"].field("length").to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            points = _matrix(rows["vector"], length)
            own = centres.get(length, np.eye(1, length))
            near = points @ own.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0)) * reach * min(1.0, depth / np.sqrt(length)) / 2
            visited = near[np.arange(len(near)), home][:, None] - near <= apart[home] + 1e-9
            visited[np.arange(len(near)), home] = False
            visits = [[h, *np.flatnonzero(v).tolist()] for h, v in zip(home.tolist(), visited, strict=True)]
            who = np.repeat(np.arange(len(visits)), [len(v) for v in visits])
            taken = rows.take(pa.array(who))
            yield pa.record_batch([taken["key"], taken["id"], taken["copies"], taken["group"], taken["vector"],
                                   pa.array([c for v in visits for c in v], type=pa.int32()),
                                   pa.array(visits, type=pa.list_(pa.int32())).take(pa.array(who))],
                                  names=["key", "id", "copies", "group", "vector", "cell", "visits"])


def _compare(part: pa.Table, min_cosine: float) -> pa.Table:
    """Links of the vectors that ask here to those asked, copies counted, and the first vector
    that links lead to here. A vector that asks itself has its other copies as links.

    Vectors at home here ask. A visitor doesn't, so it is told of its links; if both visit each other's
    cell, only the cell with the smaller number counts their link."""
    part = part.combine_chunks().sort_by("id")
    ids, copies, cell = part["id"].to_numpy(), part["copies"].to_numpy(), part["cell"][0].as_py() if len(part) else 0
    asks, asked = (np.flatnonzero(part[side].to_numpy()) for side in ("asks", "asked"))
    visits = part["visits"].combine_chunks()
    home = visits.flatten().to_numpy()[visits.offsets.to_numpy()[:-1] - visits.offsets[0].as_py()]
    homes, home_of = np.unique(home[asked], return_inverse=True)
    vectors = part["vector"].combine_chunks()
    points = _matrix(vectors, len(vectors[0]))
    others = points[asked].T
    first, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    for lo in range(0, len(asks), 256):
        block = asks[lo:lo + 256]
        near = points[block] @ others >= min_cosine
        near[block[:, None] == asked] = False
        if len(homes) > 1 or (homes != cell).any():
            elsewhere = np.array([np.isin(homes, v.as_py()) for v in visits.take(pa.array(block))]) & (homes < cell)
            near &= ~elsewhere[:, home_of]
            told = near & (homes[home_of] != cell)
            links[asked] += copies[block] @ told
        links[block] += near @ copies[asked] + np.where(np.isin(block, asked), copies[block] - 1, 0)
        a, b = np.nonzero(near)
        a, b = block[a], asked[b]
        while True:
            low = np.minimum(first[a], first[b])
            before = first.copy()
            np.minimum.at(first, first[a], low)
            np.minimum.at(first, first[b], low)
            first = first[first]
            if (first == before).all():
                break
    told = (first != np.arange(len(ids))) | (links > 0)
    told[asks] = True
    return pa.table({"key": part["key"].filter(pa.array(told)), "id": ids[told], "n_links": links[told], "first": ids[first[told]]})
