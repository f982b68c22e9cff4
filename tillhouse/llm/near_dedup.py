"""Near-duplicate detection using locality-sensitive hashing (LSH) on bands of SetSketch registers.

1. Sketch every text in one scan. All texts with identical shingle sets collapse into a single *node*.
2. Group nodes that match on a band of registers into a *bucket*. Most never collide, so their texts are not shuffled.
3. Assign each candidate to a size-bounded *cell* by its *leader*, the most central node in its buckets. A task computes
   likelihood-based similarity estimates within its cell and verifies them on the full sets. A group too large for one
   cell is split across several, and its leader is replicated to each of them to connect the splits.
4. Resolve exactly any bucket that still spans multiple components and cells. Nodes outside its main component (flagged
   ``stray``) are compared with the bucket's other nodes in *tiles*, which are pairs of cells.

Buckets are never capped or collected into one task, and candidate pairs are never materialised as rows. Only step 4
can be superlinear in the input: it costs ``stray`` nodes times bucket size, which exact results require.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.frames import (
    BLOB_OPTIONS,
    DOC_KEY,
    map_texts,
    doc_key_columns,
    select_id_and_text,
    split_candidates,
    repartition_if_small,
)
from tillhouse.llm.setsketch import REGISTER_DTYPE
from tillhouse.llm.similarity import SimilarityConfig
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join, stack
from tillhouse.session import get_parallelism, pin, create_scratch_dir
from tillhouse.sources.files import TemporaryFolder

Materializer = Callable[[DataFrame], DataFrame]

# A task holds one or two cells of about 3 MB each.
CELL_SHINGLES = 400_000

# Approximate memory overhead of a node's registers and buckets, measured in shingles.
_NODE_WEIGHT = 100


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Null or blank texts have no shingles and match nothing. ``kept`` is true when the two ids are equal, so a row with
    a null id is kept only if every id in its component is null, and duplicate rows all get the same result.
    """
    component_id = F.coalesce("keeper.doc_id", "doc_id")
    result_cols = [
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    ]
    with create_scratch_dir(docs.sparkSession, "sketches") as scratch:
        return pin(
            _with_representatives(docs, similarity, cell_shingles, scratch).select(
                "doc_id", "n_shingles", *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Keep exactly one copy of the row with the smallest id in each component. All blank texts are kept."""
    is_representative = (F.col("doc_rank") == F.col("keeper.doc_rank")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    with create_scratch_dir(docs.sparkSession, "sketches") as scratch:
        members = _with_representatives(
            docs, similarity, cell_shingles, scratch
        ).filter("keeper IS NOT NULL")
        key_counts = members.groupBy(*DOC_KEY, is_representative.alias("stays")).count()
        duplicate_keys = pin(key_counts.filter("NOT stays OR count > 1"))

    candidates, non_candidates = split_candidates(docs, duplicate_keys)
    parts = [
        non_candidates,
        skew_join(candidates, duplicate_keys, DOC_KEY, "left_anti"),
    ]
    if not duplicate_keys.filter("stays").isEmpty():
        parts.append(
            skew_join(
                candidates, duplicate_keys.filter("stays"), DOC_KEY, "left_semi"
            ).dropDuplicates(DOC_KEY)
        )
    return stack(parts).select("row.*")


def sketches(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit ``digest`` of the shingle set, and its 16-bit ``registers``."""

    def sketch_texts(texts: pa.Array) -> list:
        shingle_sets = similarity.shingle_sets(texts)
        registers = [row.tobytes() for row in similarity.sketch(shingle_sets)]
        return [
            shingle_sets.lengths,
            [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
            registers,
        ]

    return map_texts(
        repartition_if_small(docs),
        sketch_texts,
        "n_shingles long, digest binary, registers binary",
    )


def _with_representatives(
    docs: DataFrame,
    similarity: SimilarityConfig,
    cell_shingles: int,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Sketch each row and add its component's representative as ``keeper``, which is null for singletons."""
    materialize = partial(pin, scratch=scratch, options=BLOB_OPTIONS)
    texts = select_id_and_text(docs)
    sketched = materialize(sketches(texts.select("*", *doc_key_columns()), similarity))
    distinct_sets = (
        sketched.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    node_roots = _find_components(texts, nodes, similarity, cell_shingles, materialize)
    components = node_roots.select(
        "component", F.explode(F.array("node", "component")).alias("node")
    ).distinct()
    labelled = nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    members = materialize(
        labelled.select(
            "digest", "first", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    return skew_join(
        sketched,
        skew_join(members, representatives, "component").select("digest", "keeper"),
        "digest",
        "left",
    )


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    cell_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Map each ``node`` to its ``component`` root, the smallest connected node. The roots themselves are omitted."""
    members = materialize(_find_bucket_collisions(nodes, similarity))
    candidates = materialize(_with_leaders(nodes, members))
    node_data = materialize(
        _with_shingle_sets(candidates, texts, similarity, cell_shingles)
    )

    assignments = node_data.select(
        F.explode(F.array("node", "leader")).alias("node"), "cell"
    ).distinct()
    assignments = assignments.withColumns(
        {"other_cell": F.col("cell"), "component": F.col("node")}
    )
    node_roots = connected_components(_links(assignments, node_data, similarity)).toDF(
        "node", "component"
    )

    labelled = node_data.drop("registers", "shingles").join(node_roots, "node", "left")
    unresolved = materialize(
        _unresolved_bucket_members(
            members, labelled.withColumn("component", F.coalesce("component", "node"))
        )
    )
    if unresolved.isEmpty():
        return node_roots
    merged_roots = connected_components(
        _links(
            _assign_unresolved_to_cells(unresolved, cell_shingles, materialize),
            node_data,
            similarity,
        )
    )
    remapped = skew_join(
        node_roots, merged_roots.toDF("component", "low"), "component", "left"
    )
    return remapped.select(
        "node", F.coalesce("low", "component").alias("component")
    ).union(merged_roots)


def _find_bucket_collisions(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per ``bucket`` and ``node`` for buckets with two or more nodes, with the size as ``count``."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    ]
    bands = nodes.selectExpr(
        f"explode(array({', '.join(band_hashes)})) AS bucket", "node"
    )
    return skew_join(
        bands, bands.groupBy("bucket").count().filter("count > 1"), "bucket"
    )


def _with_leaders(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with ``weight``, ``centrality`` and ``leader`` (the most central neighbour)."""
    # Total bucket size approximates centrality: texts closer to their group's shared content land in larger buckets.
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    scored = members.select("bucket", "node", centrality)
    bucket_leaders = scored.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    node_leaders = skew_join(members, bucket_leaders, "bucket").groupBy("node")
    node_leaders = node_leaders.agg(
        F.sum("count").alias("centrality"), F.max("best")["node"].alias("leader")
    )
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    return nodes.select(
        "node", "registers", "first.doc_rank", "first.text_hash", weight
    ).join(node_leaders, "node")


def _assign_cells(
    nodes: DataFrame, group_cols: Sequence[str], cell_shingles: int
) -> DataFrame:
    """Add ``cell``. Small groups share a cell, and large groups are salted across as many cells as they need."""
    n_cells = F.ceil(F.sum("weight") / cell_shingles)
    with_cell_counts = skew_join(
        nodes, nodes.groupBy(*group_cols).agg(n_cells.alias("pieces")), group_cols
    )
    salt = F.pmod(F.xxhash64("node"), F.col("pieces"))
    return with_cell_counts.withColumn(
        "cell", F.pmod(F.hash(*group_cols) + salt, nodes.agg(n_cells).scalar())
    ).drop("pieces")


def _with_shingle_sets(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    cell_shingles: int,
) -> DataFrame:
    """Add ``cell`` and ``shingles``. Re-reading the texts is cheaper than storing every document's shingle set."""
    candidate_rows, _ = split_candidates(texts, candidates)
    candidate_texts = candidate_rows.select(*DOC_KEY, "row.text").dropDuplicates(
        DOC_KEY
    )
    assigned = (
        _assign_cells(candidates, ["leader"], cell_shingles)
        .join(candidate_texts, DOC_KEY)
        .drop(*DOC_KEY)
    )
    return map_texts(
        assigned,
        lambda batch: [similarity.shingle_sets(batch).as_bytes()],
        "shingles binary",
    )


def _unresolved_bucket_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return members of buckets that may have undetected edges. ``stray`` flags those outside the main component."""
    bucket_nodes = members.join(nodes, "node")
    buckets = bucket_nodes.groupBy("bucket").agg(
        F.max(F.struct("centrality", "component"))["component"].alias("main"),
        (
            (F.min("component") < F.max("component")) & (F.min("cell") < F.max("cell"))
        ).alias("open"),
    )
    unresolved = skew_join(
        bucket_nodes, buckets.filter("open"), "bucket", keys_like=members
    )
    return unresolved.selectExpr(
        "bucket", "node", "weight", "leader", "component", "component != main AS stray"
    )


def _assign_unresolved_to_cells(
    members: DataFrame, cell_shingles: int, materialize: Materializer
) -> DataFrame:
    """Pair ``stray`` nodes with every cell of their bucket, and other members with its cells that contain one."""
    # Group ``stray`` nodes separately, so the many resolved members of a large group are shuffled to only a few tiles.
    nodes = members.groupBy("node", "weight", "leader").agg(
        F.max("stray").alias("stray")
    )
    cells = _assign_cells(
        materialize(nodes), ["leader", "stray"], cell_shingles
    ).select("node", "cell")
    member_cells = members.join(cells, "node")
    join_flag = F.explode(
        F.when(F.col("stray"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    other_cells = member_cells.select(
        "bucket", F.col("cell").alias("other_cell"), join_flag.alias("stray")
    ).distinct()
    assignments = skew_join(
        member_cells, other_cells, ["bucket", "stray"], keys_like=members
    )
    return assignments.select("node", "component", "cell", "other_cell").distinct()


def _links(
    assignments: DataFrame, node_data: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between components. Each assignment maps a node to a (``cell``, ``other_cell``) tile."""

    def find_tile_edges(key: tuple, tile: pa.Table) -> pa.Table:
        registers = Ragged.of(tile["registers"], REGISTER_DTYPE).values.reshape(
            len(tile), -1
        )
        sides = tile["node" if key[0] == key[1] else "cell"].to_numpy()
        edges = similarity.connect(
            Ragged.of(tile["shingles"], "u8"),
            registers,
            tile["component"].to_numpy(),
            sides,
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["high", "low"]
        )

    tile_keys = {
        "low_cell": F.least("cell", "other_cell"),
        "high_cell": F.greatest("cell", "other_cell"),
    }
    tile_nodes = assignments.withColumns(tile_keys).join(
        node_data.select("node", "registers", "shingles"), "node"
    )
    tiles = tile_nodes.repartition(
        get_parallelism(assignments.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(find_tile_edges, "high long, low long")
