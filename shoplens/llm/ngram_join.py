"""Join documents whose word n-gram sets overlap, as a blocked sparse matrix product.

Row *i* of the incidence matrix holds the distinct word n-grams of text *i*. The overlap
counts of two texts are entries of the product of that matrix with its transpose, and a
pair is linked when its Jaccard similarity, overlap over union, reaches the threshold.

The product is computed only for blocks of texts that can hold a link. A threshold ``t``
bounds in how many n-grams two linked sets of given sizes differ. Each set is dealt by
n-gram hash into more classes than that bound, so linked sets agree in whole classes, and
the hash of such a class is a key that both carry. Sets that share a key meet in the block
of the smallest set with that key. In contrast to an index of single n-grams, a phrase that
many texts quote gives no long lists, because its n-grams rarely fill a class alone.

Unrelated texts can share a key too. Each set therefore has a sketch of about one bit per
n-gram: bit *i* tells whether an odd number of its n-grams hash to *i*. Two sketches differ in
no more bits than their sets differ in n-grams, so a set whose sketch is too far from all others
of its block has no link there, and its n-grams are never shuffled.

Inside a block, overlaps are summed over column slices by matrix multiplication. Blocks are
cut into tiles of bounded size, so any number of near copies is spread over tasks, and a tile
returns links that span its components, not all its pairs. Exact copies have equal sets and
are compared once.

A block of G different texts still costs G**2 comparisons, in (G / ``TILE_ROWS``)**2 / 2
independent tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import contract_links
from shoplens.llm.filters import split_by_keys
from shoplens.llm.words import NON_SPACE, mixed, shingle_sets, split_words, text_blocks
from shoplens.sinks.locations import shared_work_dir

TILE_ROWS = 1024
TILE_NGRAMS = 400_000
# Rows of a tile that are judged at a time, to bound memory.
STRIP_ROWS = 256
# Sets far larger than this are compared by class on a hash sample of about this many n-grams.
CLASSED_NGRAMS = 2048
# Standard deviations added to the expected differences inside such a sample.
SAMPLE_MARGIN = 7
# Bits of the smallest and the largest sketch.
SKETCH_BITS = (256, 1 << 20)


def class_keys(hashes: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each n-gram set, and their bounds: two sets at or above ``threshold`` share one.

    Sizes fall into bands whose bounds differ by the factor ``threshold``, so linked sets lie in
    the same band or in neighbours; each set has keys for its own band and the next. A band has
    more classes than linked sets can differ in. A set keeps its fullest classes, one more than can
    differ, so an agreeing class is among them. Both sets rank that class alike, and whichever keeps
    more of the ranking keeps it too.
    """
    sizes = np.diff(bounds)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    width = np.log(1 / threshold) * (1 + 1e-6) + 1e-9
    own_band = np.floor(np.log(np.maximum(sizes, 1)) / width)
    keys, texts = [], []
    for band in (own_band, own_band + 1):
        largest = np.ceil(np.exp(width * (band + 1)))
        share = np.minimum(1.0, CLASSED_NGRAMS / largest)
        differ = 2 * (1 - threshold) / (1 + threshold) * largest * share
        differ = np.where(share < 1, differ + SAMPLE_MARGIN * np.sqrt(differ) + SAMPLE_MARGIN, differ + 1e-6).astype(np.int64)
        classes = np.where((differ > 0) & (sizes > 0), differ + differ // 2 + 1, 0)
        first = np.concatenate(([0], np.cumsum(classes)))
        used = (classes[text_of] > 0) & ((hashes >> np.uint64(11)) < (share * (1 << 53)).astype(np.uint64)[text_of])
        grams, owner = mixed(hashes[used] + np.uint64(1)), text_of[used]
        cell = first[owner] + (grams % classes[owner].astype(np.uint64)).astype(np.int64)
        count = np.bincount(cell, minlength=first[-1]).astype(np.uint64)
        low = np.bincount(cell, (grams & np.uint64(0xFFFFFFFF)).astype(float), first[-1]).astype(np.uint64)
        high = np.bincount(cell, (grams >> np.uint64(32)).astype(float), first[-1]).astype(np.uint64)
        cell_text = np.repeat(np.arange(len(sizes)), classes)
        number = np.arange(first[-1]) - first[cell_text]
        place = mixed((band[cell_text] * (1 << 24) + number).astype(np.uint64) + np.uint64(1))
        key = mixed(((high << np.uint64(32)) + low) ^ place)
        # By text, then from full classes to empty ones, then by key.
        order = np.argsort((cell_text.astype(np.uint64) << np.uint64(44)) | ((np.uint64(63) - np.minimum(count, 63)) << np.uint64(38)) | (key >> np.uint64(26)))
        kept = order[number <= differ[cell_text]]
        keys.append(key[kept])
        texts.append(cell_text[kept])
    keys, texts = np.concatenate(keys), np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return keys[order], np.searchsorted(texts[order], np.arange(len(sizes) + 1))


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each n-gram set; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return np.where(np.diff(bounds) > 0, mixed(sums[bounds[1:]] - sums[bounds[:-1]]), np.uint64(0))


def parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sketches of the n-gram sets and their byte bounds; each has the next power of two of the set's size in bits."""
    sizes = np.diff(bounds)
    bits = np.exp2(np.ceil(np.log2(np.clip(sizes, *SKETCH_BITS)))).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(bits)))
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    place = first[text_of] + (hashes & (bits[text_of] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=first[-1]) & 1
    return np.packbits(odd.astype(np.uint8)), first // 8


def near_sketches(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may reach a similarity of ``percent`` with another one, judged by their sketches."""
    odd = [np.unpackbits(np.frombuffer(x, np.uint8)) for x in sketches]
    bits = np.array([len(x) for x in odd])
    widest = 2 ** int(np.ceil(np.log2(100 / percent)))
    near = np.zeros(len(odd), bool)
    for width in np.unique(bits):
        # Sizes of linked sets differ by a bounded factor; wider sketches are folded.
        rows = np.flatnonzero((bits >= width) & (bits <= width * widest))
        signs = np.stack([1 - 2 * np.bitwise_xor.reduce(odd[i].reshape(-1, width)).astype(np.float32) for i in rows])
        for at in range(0, len(rows), STRIP_ROWS):
            strip = rows[at : at + STRIP_ROWS]
            differ = (width - signs[at : at + STRIP_ROWS] @ signs.T).astype(np.int64) // 2
            may_link = (100 + percent) * differ <= (100 - percent) * (sizes[strip][:, None] + sizes[rows][None, :])
            may_link[np.arange(len(strip)), at + np.arange(len(strip))] = False
            near[strip[may_link.any(axis=1)]] = True
    return near


def _ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for data, offsets in text_blocks(texts):
        hashes, bounds = shingle_sets(split_words(data, offsets, NON_SPACE), size)
        yield hashes, bounds, _set_hashes(hashes, bounds)


def _set_sizes(size: int):
    """Column function: hash, size and sketch of a text's n-gram set."""

    @F.arrow_udf("struct<node: bigint, n_shingles: bigint, sketch: binary>")
    def set_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for hashes, bounds, node in _ngram_sets(texts, size):
                packed, ends = parity_sketches(hashes, bounds)
                sketches = pa.Array.from_buffers(pa.binary(), len(node), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
                yield pa.StructArray.from_arrays([pa.array(node.view(np.int64)), pa.array(np.diff(bounds)), sketches], ["node", "n_shingles", "sketch"])

    return set_sizes


def _set_keys(size: int, threshold: float):
    """Column function: hash and keys of a text's n-gram set. Within a task only the first of equal sets has keys."""

    @F.arrow_udf("struct<node: bigint, keys: array<bigint>>")
    def set_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for texts in batches:
            for hashes, bounds, node in _ngram_sets(texts, size):
                own, own_bounds = class_keys(hashes, bounds, threshold)
                new = np.zeros(len(node), bool)
                for i, x in enumerate(node.tolist()):
                    new[i] = x not in seen
                    seen.add(x)
                counts = np.diff(own_bounds)
                keys = own[np.repeat(new, counts)].view(np.int64)
                ends = np.concatenate(([0], np.cumsum(np.where(new, counts, 0)))).astype(np.int32)
                yield pa.StructArray.from_arrays([pa.array(node.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(keys))], ["node", "keys"])

    return set_keys


def _full_sets(size: int):
    """Column function: a text's n-gram set as packed hashes; NULL for a set that the task has already returned."""

    @F.arrow_udf("struct<node: bigint, ngrams: binary>")
    def full_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for texts in batches:
            for hashes, bounds, node in _ngram_sets(texts, size):
                sets = []
                for x, a, b in zip(node.tolist(), bounds[:-1], bounds[1:], strict=True):
                    sets.append(None if x in seen else hashes[a:b].tobytes())
                    seen.add(x)
                yield pa.StructArray.from_arrays([pa.array(node.view(np.int64)), pa.array(sets, pa.binary())], ["node", "ngrams"])

    return full_sets


def overlap_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Numbers of common elements between all ``sets``: the incidence matrix times its transpose, by column slices."""
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    starts = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(starts) - 1
    shared = np.bincount(column)[column] > 1  # an n-gram of one set adds nothing
    rows, column = rows[shared], column[shared]
    column = np.cumsum(np.concatenate(([0], np.diff(column) != 0))) if len(column) else column
    counts = np.zeros((len(sets), len(sets)), np.int32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        part = slice(*np.searchsorted(column, [at, at + columns]))
        incidence = np.zeros((len(sets), columns), np.float32)
        incidence[rows[part], column[part] - at] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    counts[np.diag_indices(len(sets))] = [len(x) for x in sets]
    return counts


def _tile_candidates(percent: int):
    def tile_candidates(tile: pa.Table) -> pa.Table:
        near = near_sketches(tile["sketch"].to_pylist(), tile["n"].to_numpy(), percent)
        return tile.select(["block", "node", "n", "text_key"]).filter(pa.array(near))

    return tile_candidates


def _tile_links(percent: int):
    def tile_links(tile: pa.Table) -> pa.Table:
        node, first = np.unique(tile["node"].to_numpy(), return_index=True)
        packed = tile["ngrams"].take(pa.array(first)).to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in packed]
        both = overlap_counts(sets)
        sizes = np.diag(both).astype(np.int64)
        linked = np.zeros(both.shape, bool)
        for at in range(0, len(node), STRIP_ROWS):
            strip = slice(at, at + STRIP_ROWS)
            linked[strip] = (100 + percent) * both[strip].astype(np.int64) >= percent * (sizes[strip, None] + sizes[None, :])
        root = np.arange(len(node))
        while True:  # the smallest row reachable by links, doubling the steps
            lower = np.min(np.broadcast_to(root, linked.shape), axis=1, where=linked, initial=len(node))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        moved = root != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    return tile_links


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by n-gram Jaccard similarities of ``percent`` or more.

    Words end at ASCII white space and compare without ASCII case. A text with fewer than
    ``ngram`` words counts as one n-gram; a NULL or wordless text has none and is in no group.
    Returns a row for each input row: ``id_col``, ``text_key`` (a hash of the text, NULL for
    NULL), ``n_shingles``, ``component_id`` (the smallest id in the group; rows without a group
    have their own id) and ``is_first`` (whether this row's id and text are the group's first).
    A NULL id sorts after all others; a group of NULL ids has a NULL ``component_id``. Repeated
    rows are returned as often as they come. Other columns are not read, whatever their names.

    Sets and keys are compared as 64-bit hashes.
    """
    shared_work_dir(docs.sparkSession)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    texts = texts.withColumn("text_key", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    rows = texts.select("id", "text_key", _set_sizes(ngram)("text").alias("s")).select("id", "text_key", "s.*").checkpoint()

    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(first, F.max("n_shingles").alias("n"), F.first("sketch").alias("sketch"))

    by_key = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = texts.select(_set_keys(ngram, percent / 100)("text").alias("k"))
    keyed = keys.select("k.node", F.explode("k.keys").alias("key")).withColumn("block", F.first("node").over(by_key))
    members = keyed.where("node != block").select("block", "node").distinct().checkpoint()
    # A block moves into the one that its smallest set is in, as a whole, which saves sets that are in several.
    into = members.groupBy(F.col("node").alias("block")).agg(F.min("block").alias("into"))
    members = members.union(members.select("block", F.col("block").alias("node")).distinct())
    members = members.join(into, "block", "left").select(F.coalesce("into", "block").alias("block"), "node").distinct()
    members = members.join(nodes.select("node", "n", "first.text_key", "sketch"), "node").checkpoint()
    tiles = _tiles(members).groupBy("block", "low", "high")
    members = tiles.applyInArrow(_tile_candidates(percent), "block bigint, node bigint, n bigint, text_key bigint").distinct().checkpoint()

    roots = contract_links(_block_links(texts, members, ngram, percent))
    grouped = nodes.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")).checkpoint()
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    named = grouped.select("node", "root").join(firsts, "root").select("node", "first")
    joined = rows.join(named, "node", "left")
    alone = F.col("first").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        "text_key",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & F.col("text_key").eqNullSafe(F.col("first.text_key")))).alias("is_first"),
    )


def _tiles(members: DataFrame) -> DataFrame:
    """``members`` dealt into tiles of their block: a row for each pair of tiles, ``low`` and ``high``, that it is needed in."""
    sizes = members.groupBy("block").agg(F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum("n") / TILE_NGRAMS)).alias("tiles"))
    tile = F.pmod(F.xxhash64("node", "block"), F.col("tiles"))
    placed = members.join(sizes, "block").select(*members.columns, tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("other"))
    return placed.select(*members.columns, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def _block_links(texts: DataFrame, members: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Links that connect the similar sets of each block, from their full n-gram sets."""

    again, _ = split_by_keys(texts, "text_key", members.select("text_key"))
    sets = again.select(_full_sets(ngram)("text").alias("s")).select("s.*").where("ngrams IS NOT NULL").dropDuplicates(["node"])
    placed = _tiles(members).select("block", "node", "low", "high")
    return placed.join(sets, "node").groupBy("block", "low", "high").applyInArrow(_tile_links(percent), "a bigint, b bigint")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`similar_groups`: the one with the smallest id.

    Repeated rows of that document go too. Wordless and NULL texts are in no group and stay.
    """
    groups = similar_groups(docs, id_col, text_col, ngram, percent).where("n_shingles > 0")
    copies = groups.groupBy(F.col(id_col).alias("__id"), F.col("text_key").alias("__key")).agg((~F.first("is_first")).alias("__gone"), F.count("*").alias("__rows"))
    copies = copies.where("__gone OR __rows > 1").checkpoint()
    some, untouched = split_by_keys(docs.withColumn("__row_key", F.xxhash64(docs[text_col])), "__row_key", copies.select("__key"))
    judged = some.join(copies, some[id_col].eqNullSafe(copies["__id"]) & (some["__row_key"] == copies["__key"]), "left")
    once = judged.where("__rows > 1 AND NOT __gone").dropDuplicates([id_col, "__row_key"])
    return judged.where("__rows IS NULL").select(*docs.columns).union(once.select(*docs.columns)).union(untouched.select(*docs.columns))


def similarity_components(spark, tables_dir: str) -> DataFrame:
    """For each document the size of its 4-gram set and the smallest id it is linked to at 85 percent similarity."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs, ngram=4, percent=85).select("doc_id", "n_shingles", "component_id")
