"""Random forests of any size: grown, saved and applied by Spark's tasks.

Inputs are cut into bins, and every block of rows is drawn from with replacement for each tree.  Nodes with very many
rows are split by sums over all blocks.  The rows of a node that is small enough then meet in one task, which grows
everything below it.  Trees are saved as a table of nodes and applied tree by tree, so no machine holds a whole forest.

Splits do not depend on those below them.  A tree's saved nodes therefore also hold every tree that a lower depth or a
larger minimum of rows per split would have grown, and a grid search fits one forest for all of these settings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.modeling import PREDICTION_COL, model_frame
from ledgerlens.session import materialize, run_dir

# Trees do not grow deeper than this; it stands for "no depth limit".
MAX_TREE_DEPTH = 30
#: Nodes that the trees of one group may have; a tree has up to two for each training row.
GROUP_NODES = 500_000_000
#: Training rows in a partition where there are many, and in the first few partitions, so that small fits are shared out.
PART_ROWS, FEW_ROWS, FEW_PARTS = 20_000, 200, 32
#: Rows of the largest node that one task grows on its own, and rows that a task has at least where trees are small.
TASK_ROWS, LEAST_ROWS = 200_000, 50_000
#: Rows from which the bins are taken, rows that meet a tree in one task, and nodes that are split at a time.
BIN_ROWS, SCORED_ROWS, SPLIT_NODES = 10_000, 200_000, 96

NODE = np.dtype([(name, "i8") for name in ("left", "right", "rows", "depth", "feature", "cut")] + [("value", "f8"), ("gain", "f8")])
SPLIT = np.dtype([(name, "i8") for name in ("feature", "cut", "left_rows")] + [(name, "f8") for name in ("gain", "value", "left_value", "right_value")])
SAVED = "treeID int, id long, left long, right long, rows long, value double, gain double, feature int, threshold double"


class Forest(NamedTuple):
    """A fitted forest: a folder with the nodes of a group of trees each in ``group-0``, ``group-1``, ..."""

    path: str
    inputs: tuple[str, ...]
    groups: tuple[int, ...]

    def _saved(self) -> list[str]:
        return [f"{self.path}/group-{number}" for number in range(len(self.groups))]

    def nodes(self, spark: SparkSession | None = None) -> DataFrame:
        """The nodes of all trees, which are numbered through."""
        spark, first, found = spark or SparkSession.active(), 0, []
        for path, size in zip(self._saved(), self.groups):
            found.append(_nodes(spark.read.parquet(f"{path}/data")).withColumn("treeID", F.col("treeID") + first))
            first += size
        return _union(found)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the mean prediction of all trees."""
        rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "forest-input")
        found = _tree_values(self, rows, [(MAX_TREE_DEPTH, 0)]).groupBy("_row").agg((F.sum("s0") / sum(self.groups)).alias(PREDICTION_COL))
        return rows.join(found, "_row", "left").drop("_row")

    def importances(self) -> list[float]:
        """Each input's share of the total reduction in squared error, averaged over trees."""
        gains = self.nodes().where("left >= 0").groupBy("treeID", "feature").agg(F.sum(F.col("gain") * F.col("rows")).alias("gain")).toPandas()
        shares = gains["gain"] / gains.groupby("treeID")["gain"].transform("sum")
        found = np.bincount(gains["feature"], shares, len(self.inputs))
        return (found / found.sum() if found.sum() else found).tolist()

    def save(self, path: str) -> None:
        """Copy the forest to a new folder."""
        spark = SparkSession.active()
        for number, saved in enumerate(self._saved()):
            spark.read.parquet(f"{saved}/data").write.parquet(f"{path}/group-{number}/data")
        spark.createDataFrame([(list(self.inputs), list(self.groups))], "inputs array<string>, groups array<int>").write.parquet(f"{path}/about")


def load_forest(path: str) -> Forest:
    about = SparkSession.active().read.parquet(f"{path}/about").first()
    return Forest(path, tuple(about.inputs), tuple(about.groups))


def _union(tables: list[DataFrame]) -> DataFrame:
    total = tables[0]
    for table in tables[1:]:
        total = total.unionByName(table)
    return total


def _leaves(left: np.ndarray, right: np.ndarray, feature: np.ndarray, limit: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The place of the leaf that each row of ``inputs`` reaches; values up to a node's limit go left."""
    at = np.zeros(len(inputs), np.int64)
    moving = np.flatnonzero(left[at] >= 0)
    while len(moving):
        here = at[moving]
        at[moving] = np.where(inputs[moving, feature[here]] > limit[here], right[here], left[here])
        moving = moving[left[at[moving]] >= 0]
    return at


class _Tree:
    """The nodes of one tree as arrays, in the order of their ids."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes = nodes.sort_values("id")
        self.ids, self.rows, self.value = (nodes[name].to_numpy() for name in ("id", "rows", "value"))
        self.left, self.right = (np.where(nodes[side] >= 0, np.searchsorted(self.ids, nodes[side]), -1) for side in ("left", "right"))
        self.parent, self.depth = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        self.levels = [np.zeros(1, np.int64)]
        while len(inner := self.levels[-1][self.left[self.levels[-1]] >= 0]):
            below = np.concatenate([self.left[inner], self.right[inner]])
            self.parent[below], self.depth[below] = np.tile(inner, 2), len(self.levels)
            self.levels.append(below)

    def ends(self, max_depth: int, min_split: int) -> np.ndarray:
        """The node where each node's path ends if trees are that shallow and smaller nodes are not split."""
        whole = (self.depth < max_depth) & (self.rows >= min_split)
        ends = np.arange(len(self.left))
        for level in self.levels[1:]:
            above = self.parent[level]
            ends[level] = np.where((ends[above] == above) & whole[above], level, ends[above])
        return ends

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        return _leaves(self.left, self.right, self.nodes["feature"].to_numpy(), self.nodes["threshold"].to_numpy(), inputs)


def _nodes(saved: DataFrame) -> DataFrame:
    data = {"id": "id", "left": "leftChild", "right": "rightChild", "rows": "rawCount", "value": "prediction", "gain": "gain", "feature": "split.featureIndex"}
    threshold = F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")
    return saved.select("treeID", *[F.col(f"nodeData.{field}").alias(name) for name, field in data.items()], threshold)


def _save_nodes(nodes: DataFrame, path: str) -> None:
    threshold = F.when(F.col("left") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    data = {"id": "id", "value": "prediction", "rows": "rawCount", "gain": "gain", "left": "leftChild", "right": "rightChild"}
    nodes.select("treeID", F.struct(*[F.col(name).alias(field) for name, field in data.items()], split.alias("split")).alias("nodeData")).write.parquet(f"{path}/data")


def prune_trees(source: str, target: str, min_split: int = 2, max_depth: int = MAX_TREE_DEPTH) -> None:
    """Copy a saved group of trees without splits of fewer than ``min_split`` rows or below ``max_depth``.

    The result equals trees fitted with these settings.  Rows are counted as drawn for the tree, with repetitions.
    """

    def kept(nodes: pd.DataFrame) -> pd.DataFrame:
        tree = _Tree(nodes)
        ends = tree.ends(max_depth, min_split)
        found = tree.nodes[ends == np.arange(len(ends))].copy()
        # A node that ends paths from below has lost its children.
        found.loc[~found["left"].isin(found["id"]), ["left", "right", "feature", "gain"]] = -1
        return found

    _save_nodes(_nodes(SparkSession.active().read.parquet(f"{source}/data")).groupBy("treeID").applyInPandas(kept, SAVED), target)


def _tree_values(forest: Forest, rows: DataFrame, settings: Sequence[tuple[int, int]]) -> DataFrame:
    """(_row, tree, s0, s1, ...): what each tree says of each row, if it had each (max_depth, min_split) of ``settings``.

    A tree meets a bounded part of the rows at a time.
    """
    parts, trees = max(1, -(-rows.count() // SCORED_ROWS)), sum(forest.groups)
    part, width = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int").alias("part"), len(forest.inputs)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, some in batch.groupby("part"):
                inputs = some[list(forest.inputs)].to_numpy("f8", na_value=np.nan)
                yield pd.DataFrame({"part": [number], "ids": [some["_row"].to_numpy("i8").tobytes()], "inputs": [inputs.tobytes()]})

    def values(nodes: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or some.empty:
            return pd.DataFrame({"_row": [], "tree": []} | {f"s{k}": [] for k in range(len(settings))})
        tree = _Tree(nodes)
        reached = tree.leaves(np.frombuffer(b"".join(some["inputs"])).reshape(-1, width))
        found = {f"s{k}": tree.value[tree.ends(*setting)[reached]] for k, setting in enumerate(settings)}
        return pd.DataFrame({"_row": np.frombuffer(b"".join(some["ids"]), "i8"), "tree": nodes["treeID"].iloc[0]} | found)

    blocks = model_frame(rows, forest.inputs, keep=["_row"]).withColumn("part", part).mapInPandas(packed, "part int, ids binary, inputs binary")
    blocks = blocks.withColumn("treeID", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    nodes = forest.nodes(rows.sparkSession).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    schema = ", ".join(["_row long", "tree int", *[f"s{k} double" for k in range(len(settings))]])
    keys = "treeID", "part"
    return nodes.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(values, schema)


def _thresholds(frame: DataFrame, features: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Per input, up to ``max_bins`` - 1 limits between its values that part the rows evenly.

    They are taken from rows picked by a hash; those of inputs with few values lie between all of them.
    """
    picked = frame.select(*features).orderBy(F.xxhash64(*frame.columns), *frame.columns).limit(BIN_ROWS).toPandas()
    found = []
    for name in features:
        values, counts = np.unique(picked[name], return_counts=True)
        last = np.arange(len(values) - 1)
        if len(values) > max_bins:
            last = np.unique(np.searchsorted(counts.cumsum(), len(picked) * np.arange(1, max_bins) / max_bins).clip(0, len(values) - 2))
        found.append((values[last] + values[last + 1]) / 2)
    return found


def _histograms(bins: np.ndarray, at: np.ndarray, times: np.ndarray, label: np.ndarray, nodes: int, width: int) -> list[np.ndarray]:
    """Rows drawn and the sum of their labels, by node, input and bin."""
    inputs = bins.shape[1]
    cell = ((at[:, None] * inputs + np.arange(inputs)) * width + bins).ravel()
    return [np.bincount(cell, np.repeat(x, inputs), nodes * inputs * width).reshape(nodes, inputs, width) for x in (times, times * label)]


def _best_splits(count: np.ndarray, total: np.ndarray, min_leaf: int, value: np.ndarray) -> np.ndarray:
    """The split of each node that lowers its squared error most; ``total`` has sums of the label less ``value``."""
    rows = count[:, 0].sum(1)
    shift = total[:, 0].sum(1) / rows
    left, moved = count.cumsum(2)[..., :-1], (total - count * shift[:, None, None]).cumsum(2)[..., :-1]
    right = rows[:, None, None] - left
    gain = np.where((left >= min_leaf) & (right >= min_leaf), moved**2 / np.maximum(left * right, 1), 0)
    best = gain.reshape(len(gain), -1).argmax(1)
    gain, left, right, moved = (table.reshape(len(table), -1)[np.arange(len(table)), best] for table in (gain, left, right, moved))
    found = np.zeros(len(rows), SPLIT)
    found["feature"], found["cut"] = np.divmod(best, count.shape[2] - 1)
    found["value"], found["left_rows"] = value + shift, left
    found["left_value"], found["right_value"] = found["value"] + moved / np.maximum(left, 1), found["value"] - moved / np.maximum(right, 1)
    # Smaller gains come from rounding.
    found["gain"] = np.where(gain > (1e-10 * found["value"]) ** 2, gain, 0)
    return found


def _split_nodes(nodes: np.ndarray, places: np.ndarray, splits: np.ndarray, first: int) -> np.ndarray:
    """Note the splits of the nodes at ``places``, and return their children, numbered from ``first``."""
    nodes["value"][places] = splits["value"]
    places, splits = places[splits["gain"] > 0], splits[splits["gain"] > 0]
    for name in ("gain", "feature", "cut"):
        nodes[name][places] = splits[name]
    nodes["left"][places] = first + 2 * np.arange(len(places))
    nodes["right"][places] = nodes["left"][places] + 1
    below = _new_nodes(2 * len(places))
    below["depth"] = np.repeat(nodes["depth"][places] + 1, 2)
    below["rows"][::2], below["rows"][1::2] = splits["left_rows"], nodes["rows"][places] - splits["left_rows"]
    below["value"][::2], below["value"][1::2] = splits["left_value"], splits["right_value"]
    return below


def _new_nodes(count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE)
    for name in ("left", "right", "feature", "gain"):
        nodes[name] = -1
    return nodes


class _Grower(NamedTuple):
    """Grows trees on blocks of binned rows."""

    inputs: int
    width: int
    seed: int
    max_depth: int
    min_leaf: int
    min_split: int

    @property
    def row(self) -> np.dtype:
        return np.dtype([("bins", np.min_scalar_type(self.width), (self.inputs,)), ("times", "u2"), ("label", "f8")])

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["rows"] >= max(self.min_split, 2 * self.min_leaf)) & (nodes["depth"] < self.max_depth)

    def drawn(self, block: int, data: bytes, tree: int) -> np.ndarray:
        """As many rows of a block as it has, drawn with replacement; ``times`` says how often."""
        rows = np.frombuffer(data, self.row).copy()
        rows["times"] = np.bincount(np.random.default_rng([self.seed % 2**63, tree, block]).integers(0, len(rows), len(rows)), minlength=len(rows))
        return rows[rows["times"] > 0]

    def grow(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """The nodes at and below a node with these rows, level by level."""
        at, root = np.zeros(len(rows), np.int64), _new_nodes(1)
        root["rows"], root["depth"], root["value"] = rows["times"].sum(dtype="i8"), depth, np.average(rows["label"], weights=rows["times"])
        levels, first = [root], 1
        while len(level := levels[-1]):
            open_ = self.may_split(level)
            places, stay = np.flatnonzero(open_), open_[at]
            rows, at = rows[stay], (np.cumsum(open_) - 1)[at[stay]]
            order = np.argsort(at, kind="stable")
            rows, at, splits = rows[order], at[order], np.zeros(len(places), SPLIT)
            for start in range(0, len(places), SPLIT_NODES):
                value = level["value"][places[start : start + SPLIT_NODES]]
                some = slice(*np.searchsorted(at, [start, start + len(value)]))
                here = at[some] - start
                sums = _histograms(rows["bins"][some], here, rows["times"][some], rows["label"][some] - value[here], len(value), self.width)
                splits[start : start + len(value)] = _best_splits(*sums, self.min_leaf, value)
            levels.append(_split_nodes(level, places, splits, first))
            first += len(levels[-1])
            split = splits["gain"] > 0
            rows, at = rows[split[at]], at[split[at]]
            right = rows["bins"][np.arange(len(rows)), splits["feature"][at]] > splits["cut"][at]
            at = 2 * (np.cumsum(split) - 1)[at] + right
        return np.concatenate(levels)


def _reached(nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return _leaves(nodes["left"], nodes["right"], nodes["feature"], nodes["cut"], rows["bins"])


def _upper_nodes(blocks: DataFrame, grower: _Grower, trees: range, rows: int) -> dict[int, np.ndarray]:
    """Each tree down to nodes that a single task can grow on, split by sums over all blocks.

    A tree has few such nodes: those with more than ``TASK_ROWS`` rows, and their children.
    """
    upper = {tree: _new_nodes(1) for tree in trees}
    for nodes in upper.values():
        nodes["rows"] = rows
    done = dict.fromkeys(trees, 0)
    while True:
        large = {tree: done[tree] + np.flatnonzero((nodes["rows"][done[tree] :] > TASK_ROWS) & grower.may_split(nodes[done[tree] :])) for tree, nodes in upper.items()}
        large = {tree: places for tree, places in large.items() if len(places)}
        if not large:
            return upper

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, data in zip(batch["block"], batch["data"]):
                    for tree, places in large.items():
                        drawn = grower.drawn(block, data, tree)
                        at = _reached(upper[tree], drawn)
                        drawn, at = drawn[np.isin(at, places)], np.searchsorted(places, at[np.isin(at, places)])
                        found = np.stack(_histograms(drawn["bins"], at, drawn["times"], drawn["label"], len(places), grower.width))
                        sums[tree] = sums[tree] + found if tree in sums else found
            for tree, (count, total) in sums.items():
                place, cell = np.nonzero(count.reshape(len(count), -1))
                pick = lambda table: table.reshape(len(table), -1)[place, cell]
                yield pd.DataFrame({"tree": tree, "place": large[tree][place], "cell": cell, "count": pick(count), "total": pick(total)})

        def chosen(sums: pd.DataFrame) -> pd.DataFrame:
            tables = np.zeros((2, 1, grower.inputs * grower.width))
            tables[:, 0, sums["cell"]] = sums[["count", "total"]].to_numpy().T
            split = _best_splits(*tables.reshape(2, 1, grower.inputs, grower.width), grower.min_leaf, np.zeros(1))
            return pd.DataFrame({"tree": sums["tree"].iloc[:1], "place": sums["place"].iloc[:1]} | {name: split[name] for name in SPLIT.names})

        sums = blocks.mapInPandas(summed, "tree int, place long, cell int, count double, total double")
        sums = sums.groupBy("tree", "place", "cell").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        fields = [f"{name} {'long' if SPLIT[name].kind == 'i' else 'double'}" for name in SPLIT.names]
        found = sums.groupBy("tree", "place").applyInPandas(chosen, ", ".join(["tree int", "place long", *fields])).toPandas()
        for tree, some in found.sort_values("place").groupby("tree"):
            splits = np.zeros(len(some), SPLIT)
            for name in SPLIT.names:
                splits[name] = some[name]
            done[tree] = len(upper[tree])
            upper[tree] = np.concatenate([upper[tree], _split_nodes(upper[tree], some["place"].to_numpy(), splits, len(upper[tree]))])
        for tree in trees:
            if tree not in large:
                done[tree] = len(upper[tree])


def _grown_trees(blocks: DataFrame, grower: _Grower, trees: range, rows: int, cuts: list[np.ndarray]) -> DataFrame:
    """The nodes of these trees.  Those that a task grows below an upper node have its place in the high bits of their id."""
    upper = _upper_nodes(blocks, grower, trees, rows)
    alone = {tree: (nodes["left"] < 0) & ((nodes["rows"] <= TASK_ROWS) | (len(nodes) == 1) & ~grower.may_split(nodes)) for tree, nodes in upper.items()}

    def table(tree: int, nodes: np.ndarray, ids: np.ndarray, child: np.ndarray, some: np.ndarray | slice = slice(None)) -> pd.DataFrame:
        limits = [cuts[feature][cut] if left >= 0 else np.nan for left, feature, cut in zip(*(nodes[name].tolist() for name in ("left", "feature", "cut")))]
        sides = {side: np.where(nodes[side] >= 0, child[nodes[side]], -1) for side in ("left", "right")}
        found = {"treeID": tree - trees.start, "id": ids, **sides, **{name: nodes[name] for name in ("rows", "value", "gain", "feature")}, "threshold": limits}
        return pd.DataFrame(found)[some]

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                found = []
                for tree, nodes in upper.items():
                    drawn = grower.drawn(block, data, tree)
                    at = _reached(nodes, drawn)
                    found += [(tree, place, block, drawn[at == place].tobytes()) for place in np.unique(at) if alone[tree][place]]
                yield pd.DataFrame(found, columns=["tree", "place", "block", "data"])

    def grown(pieces: pd.DataFrame) -> pd.DataFrame:
        tree, place = int(pieces["tree"].iloc[0]), int(pieces["place"].iloc[0])
        drawn = np.frombuffer(b"".join(pieces.sort_values("block")["data"]), grower.row)
        nodes = grower.grow(drawn, int(upper[tree]["depth"][place]))
        ids = (place << 32) + np.arange(len(nodes))
        return table(tree, nodes, ids, ids)

    pieces = blocks.mapInPandas(dealt, "tree int, place long, block long, data binary")
    tasks = min(1000, sum(int(some.sum()) for some in alone.values()), max(FEW_PARTS, rows * len(trees) // LEAST_ROWS))
    found = pieces.repartition(max(1, tasks), "tree", "place").groupBy("tree", "place").applyInPandas(grown, SAVED)
    above = [table(tree, nodes, ids := np.arange(len(nodes)) << 32, ids, ~alone[tree]) for tree, nodes in upper.items() if not alone[tree].all()]
    return found.union(blocks.sparkSession.createDataFrame(pd.concat(above), SAVED)) if above else found


def _binned_blocks(frame: DataFrame, rows: int, features: Sequence[str], label: str, grower: _Grower, cuts: list[np.ndarray]) -> DataFrame:
    """Training rows in blocks that are the same wherever the rows lay before; draws go by block and place."""
    parts = max(1, -(-rows // PART_ROWS), min(rows // FEW_ROWS, FEW_PARTS))
    order = F.xxhash64(F.lit(grower.seed), *frame.columns)
    placed = frame.repartition(parts, *frame.columns).sortWithinPartitions(order, *frame.columns).withColumn("_place", F.monotonically_increasing_id())

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            if batch.isna().any(axis=None):
                raise ValueError(f"training rows lack values: {list(batch.columns[batch.isna().any()])}")
            found = np.zeros(len(batch), grower.row)
            found["label"] = batch[label]
            for number, name in enumerate(features):
                found["bins"][:, number] = np.searchsorted(cuts[number], batch[name])
            yield pd.DataFrame({"block": [batch["_place"].iloc[0]], "data": [found.tobytes()]})

    return materialize(placed.mapInPandas(binned, "block long, data binary"), "forest-blocks")


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    max_depth: int | None = None,
    min_leaf: int = 1,
    min_split: int = 2,
    seed: int = 42,
    max_bins: int = 32,
    path: str | None = None,
) -> Forest:
    """Bootstrap random forest regression with every input considered at each split; ``max_depth=None`` means 30 levels.

    The trees are written to ``path``, by default a new folder in the shared one.  The result depends on the training
    rows and settings, not on how the rows are partitioned.
    """
    path = path or run_dir(train.sparkSession, "forest")
    depth = MAX_TREE_DEPTH if max_depth is None else max_depth
    frame = materialize(model_frame(train, features, label), "forest-rows")
    rows = frame.count()
    if not rows:
        raise ValueError("a forest needs training rows")
    cuts = _thresholds(frame, features, max_bins)
    grower = _Grower(len(features), max(2, max_bins), seed, depth, min_leaf, min_split)
    blocks = _binned_blocks(frame, rows, features, label, grower, cuts)
    size = min(trees, max(1, GROUP_NODES // max(1, min(2 * rows, 2 ** (depth + 1)))))
    groups = tuple(min(size, trees - first) for first in range(0, trees, size))
    for number, count in enumerate(groups):
        _save_nodes(_grown_trees(blocks, grower, range(number * size, number * size + count), rows, cuts), f"{path}/group-{number}")
    return Forest(path, tuple(features), groups)


def _candidate_scores(forest: Forest, held: DataFrame, label: str, trees: Sequence[int], settings: list[tuple[int, int]]) -> list[tuple]:
    """(trees, max_depth, min_split, r2) on held-out rows, for the first trees of a forest and smaller trees within it."""
    held = materialize(model_frame(held, forest.inputs, label).withColumn("_row", F.monotonically_increasing_id()), "held-out")
    sums = [F.sum(F.when(F.col("tree") < count, F.col(f"s{k}"))).alias(f"s{count}_{k}") for count in trees for k in range(len(settings))]
    judged = held.join(_tree_values(forest, held, settings).groupBy("_row").agg(*sums), "_row")
    actual = F.col(label)
    errors = [F.avg((actual - F.col(f"s{count}_{k}") / count) ** 2).alias(f"s{count}_{k}") for count in trees for k in range(len(settings))]
    found = judged.agg(F.var_pop(actual).alias("var"), *errors).first()
    rows = []
    for count in trees:
        for k, (depth, split) in enumerate(settings):
            error = found[f"s{count}_{k}"]
            score = None if error is None else 1 - error / found["var"] if found["var"] else float(error == 0)
            rows.append((count, depth, split, score))
    return rows


def tune_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    folds: int = 3,
    trees: Sequence[int] = (100, 200),
    depths: Sequence[int | None] = (5, 10, None),
    min_leaves: Sequence[int] = (1, 2),
    min_splits: Sequence[int] = (2, 5),
    seed: int = 42,
    key: str = "customer_id",
    parallelism: int = 3,
) -> tuple[Forest, DataFrame]:
    """K-fold grid search scored by R^2.

    Returns the best candidate refitted on all training rows, and one row per candidate with its mean fold R^2 and
    whether it is the best.  Of equal candidates the smaller is best.  A row's fold follows from a hash of ``key``, so
    scores do not depend on how rows are partitioned.  ``parallelism`` forests are fitted and scored at a time.
    """
    spark = train.sparkSession
    settings = list(product([MAX_TREE_DEPTH if depth is None else depth for depth in depths], min_splits))
    train = materialize(train.select(key, *features, label), "tuning-rows")
    fold = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds))

    def scored(task: tuple[int, int]) -> list[tuple]:
        min_leaf, number = task
        learned, held = train.where(fold != number), train.where(fold == number)
        if learned.isEmpty() or held.isEmpty():
            return []
        forest = fit_forest(learned, features, label, max(trees), max(depth for depth, _ in settings), min_leaf, seed=seed)
        return [((count, depth, min_leaf, split), score) for count, depth, split, score in _candidate_scores(forest, held, label, trees, settings)]

    scores: dict[tuple[int, int, int, int], list[float]] = {}
    # A small fit leaves most of a cluster idle between its jobs.
    with ThreadPool(parallelism) as pool:
        for found in pool.map(inheritable_thread_target(spark)(scored), product(min_leaves, range(folds)), chunksize=1):
            for candidate, score in found:
                scores.setdefault(candidate, []).append(score)
    means = {candidate: sum(found) / len(found) for candidate, found in scores.items()}
    best = min(means, key=lambda candidate: (-means[candidate], candidate))
    count, depth, min_leaf, split = best
    schema = "trees int, max_depth int, min_leaf int, min_split int, mean_cv_r2 double, best boolean"
    results = spark.createDataFrame([(*candidate, means[candidate], candidate == best) for candidate in sorted(means)], schema)
    return fit_forest(train, features, label, count, depth, min_leaf, split, seed), results
