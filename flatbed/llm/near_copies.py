"""Near copies: documents whose sets of word shingles are almost the same.

Each document gets a SuperMinHash signature. Every shingle visits all places of
the signature in an order of its own, with a value that grows by one at each
step, and leaves its value where none smaller stands. Places of one shingle
thus never get the same rank, which makes the estimate steadier than with
independent hashes, and once every place holds a value below the next step the
rest of the steps is left out.

Signatures are cut into bands. Documents that agree on a band are joined, at
first without looking, into families, of which each is a component of that
graph. Within a family the full shingle sets are compared, whatever bands
brought its members there, and documents are linked where they are alike
enough. The links' components are the result.

Documents with equal sets are represented by one. A family too large for one
task is cut into parts, and every two parts are compared in a task of their own
that returns no more links than it has documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.components import components
from flatbed.llm.frames import keyed, map_slices, saved
from flatbed.llm.words import mix, run_hashes, split_words

#: Places of a signature; a prime, so that any stride visits all of them.
PLACES = 127

#: Most pairs that may be missed, as a share, just at the threshold and without a third document between them.
MISSED = 1e-4

#: Shingles and documents of a family compared with each other in one task.
PART_SHINGLES = 1_000_000
PART_DOCUMENTS = 2_000


def band_rows(percent: int) -> int:
    """The longest bands that miss few enough pairs at the threshold."""
    like = percent / 100
    return max((r for r in range(1, 13) if (1 - like**r) ** (PLACES // r) <= MISSED), default=1)


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, in order; a text of fewer words is one shingle."""
    words = split_words(column, lower=True)
    at, hashes = words.runs(length)
    rows = words.text[at]
    counts = np.diff(words.first)
    for short in range(1, length):
        few = np.flatnonzero(counts == short)
        if len(few):
            whole = run_hashes(words.hashes, short)[words.first[few]]
            rows, hashes = np.r_[rows, few], np.r_[hashes, whole + np.uint64(short)]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][: len(rows)]
    return rows[new], hashes[new]


def signatures(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of `count` sets, given as rows and hashes of their elements."""
    least = np.full(count * PLACES, ~np.uint64(0), np.uint64)
    drawn = mix(hashes + np.uint64(0x5851_F42D_4C95_7F2D))
    stride = (drawn % np.uint64(PLACES - 1)).astype(np.int64) + 1
    place = (drawn >> np.uint64(32)).astype(np.int64) % PLACES
    for step in range(PLACES):
        value = mix(hashes ^ np.uint64(step * 0x1000_0000_01B3)) >> np.uint64(7) | np.uint64(step) << np.uint64(57)
        np.minimum.at(least, rows * PLACES + place, value)
        open_rows = least.reshape(count, PLACES).max(1) >= np.uint64(step + 1) << np.uint64(57)
        going = open_rows[rows]
        if not going.any():
            break
        rows, hashes, stride, place = rows[going], hashes[going], stride[going], place[going]
        place = (place + stride) % PLACES
    return least.reshape(count, PLACES)


def _describe(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc, n_shingles, set_a and set_b (equal for equal sets), bands."""
    length = band_rows(percent)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = shingle_sets(batch.column("text"), shingle)
        count = batch.num_rows
        sizes = np.bincount(rows, minlength=count)
        sums = []
        for salt in (1, 2):
            running = np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)]
            ends = np.cumsum(sizes)
            sums.append((running[ends] - running[ends - sizes]).view(np.int64))
        least = signatures(rows, hashes, count)
        bands = np.zeros((count, PLACES // length), np.uint64)
        bands += np.arange(bands.shape[1], dtype=np.uint64)
        for k in range(length):
            bands = mix(bands + least[:, k : length * bands.shape[1] : length])
        flat = pa.array(bands.view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * bands.shape[1], pa.int32()), flat)
        columns = [batch.column("doc"), pa.array(sizes.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), lists]
        return pa.record_batch(columns, names=["doc", "n_shingles", "set_a", "set_b", "bands"])

    return map_slices(docs, "text", run, "doc long, n_shingles long, set_a long, set_b long, bands array<long>")


def _links(ids: np.ndarray, family: np.ndarray, texts: pa.Array, shingle: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document, and the smallest one of its family here that links reach, where that is another."""
    order = np.lexsort((ids, family))
    ids, family, texts = ids[order], family[order], texts.take(pa.array(order))
    rows, hashes = shingle_sets(texts, shingle)
    sizes = np.bincount(rows, minlength=len(ids))
    terms = np.unique(hashes ^ mix(family[rows].astype(np.uint64)), return_inverse=True)[1]
    shared = np.bincount(terms)[terms] > 1
    rows, terms = rows[shared], terms[shared]
    first = np.searchsorted(rows, np.arange(len(ids) + 1))
    by_term = np.argsort(terms, kind="stable")
    holders = rows[by_term]
    starts = np.searchsorted(terms[by_term], np.arange(terms.max() + 2 if len(terms) else 1))
    label = np.arange(len(ids))
    for row in range(len(ids)):
        own = terms[first[row] : first[row + 1]]
        # Holders of a term stand in order: those before this row come first.
        before = starts[own]
        lengths = starts[own + 1] - before
        total = int(lengths.sum())
        if total == len(own):
            continue
        found = holders[np.repeat(before - np.cumsum(lengths) + lengths, lengths) + np.arange(total)]
        found = found[found < row]
        if not len(found):
            continue
        base = int(found.min())
        common = np.bincount(found - base)
        others = np.flatnonzero(common)
        common = common[others]
        others += base
        linked = others[100 * common >= percent * (sizes[row] + sizes[others] - common)]
        if len(linked):
            labels = np.unique(label[linked])
            label[row] = labels[0]
            if len(labels) > 1:
                label[: row + 1][np.isin(label[: row + 1], labels)] = labels[0]
    other = label != np.arange(len(ids))
    return ids[other], ids[label[other]]


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row: doc_id, n_shingles, component_id.

    Documents are linked if what their sets of `shingle` words share is at
    least `percent` hundredths of what both hold. `component_id` is the
    smallest doc_id that links reach. Texts are compared in small letters (A to
    Z); null or without words, they are linked with nothing. Rows of one doc_id
    count as one document; each row without one is a document after all others.
    """
    rows, last = keyed(docs)
    known = lambda name: F.when(F.col(name) <= last, F.col(name))
    found = _compare(rows.select("doc", "row.text"), shingle, percent)
    return found.select(known("doc").alias("doc_id"), "n_shingles", known("component").alias("component_id"))


def _compare(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """For each row of doc and text: doc, n_shingles, component (the smallest doc that links reach)."""
    described = saved(_describe(rows, shingle, percent), "signatures")
    sets = described.where("n_shingles > 0").groupBy("set_a", "set_b")
    sets = saved(sets.agg(F.min("doc").alias("first"), F.first("n_shingles").alias("size"), F.min("bands").alias("bands")), "sets")

    banded = sets.select("first", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("first").alias("smallest"), F.count("*").alias("count")).where("count > 1")
    families = components(banded.join(smallest, "band").select("first", "smallest"))
    heads = families.select(F.col("component").alias("node"), "component").distinct()
    member = families.union(heads).withColumnRenamed("node", "first").join(sets.select("first", "size"), "first")

    whole = member.groupBy("component").agg(F.sum("size").alias("shingles"), F.count("*").alias("count"))
    parts = F.greatest(F.ceil(F.col("shingles") / PART_SHINGLES), F.ceil(F.col("count") / PART_DOCUMENTS))
    whole = saved(whole.withColumn("parts", parts.cast("long")), "families")
    groups = (whole.agg(F.sum("shingles")).first()[0] or 0) // PART_SHINGLES + 1
    part = F.pmod(F.xxhash64("first"), "parts")
    member = (
        member.drop("size")
        .join(whole.select("component", "parts"), "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            F.col("first").alias("doc"),
            F.col("component").alias("family"),
            # Small families share a task; each two parts of a large one have their own.
            F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod("component", F.lit(groups))).alias("group"),
            F.when(F.col("parts") > 1, F.least("part", "other")).otherwise(-1).alias("low"),
            F.when(F.col("parts") > 1, F.greatest("part", "other")).otherwise(-1).alias("high"),
        )
    )

    def link(table: pa.Table) -> pa.Table:
        nodes, smallest = _links(table["doc"].to_numpy(), table["family"].to_numpy(), table["text"].combine_chunks(), shingle, percent)
        return pa.table({"node": nodes, "other": smallest})

    linked = rows.join(member, "doc").groupBy("group", "low", "high").applyInArrow(link, "node long, other long")
    linked = components(linked)
    return (
        described.join(sets.select("set_a", "set_b", "first"), ["set_a", "set_b"], "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc", "n_shingles", F.coalesce("component", "first", "doc").alias("component"))
    )


def keep_first(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of their near copies, with the columns they came with."""
    rows, _ = keyed(docs)
    dropped = _compare(rows.select("doc", "row.text"), shingle, percent).where("doc != component")
    return rows.join(dropped.select("doc").distinct(), "doc", "left_anti").select("row.*")
