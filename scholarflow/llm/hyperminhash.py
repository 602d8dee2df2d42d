"""Near-duplicate documents by HyperMinHash.

A document's word shingles fall into buckets by hash, and each bucket keeps its
smallest value in 16 bits: the count of leading zeros and a few bits of mantissa.
Bands of registers bring likely copies together, the registers estimate how
alike they are, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm.bytetext import Words, binary_column, mix, shingle_sets, slices
from scholarflow.llm.components import connected_components, stored
from scholarflow.session import shuffle_partitions
from scholarflow.sources.tables import read_table

REGISTERS = 256
MANTISSA_BITS = 10
#: Registers in a band.  Two sets alike at 0.8 agree in a band with chance 0.26, and
#: so miss each other in all 42 bands three times in a million.  Shorter bands would
#: hardly find more, but bring together many texts that share one common line.
BAND = 6
#: Standard deviations by which an estimate may fall short before a pair is
#: given up without looking at its full sets.  At 0.8 that loses one pair in 80 million,
#: far fewer than the bands do.
SLACK = 6

_U = np.uint64
_BUCKET_BITS = REGISTERS.bit_length() - 1
#: For each register, the order in which others lend it a value if it is empty.
_LENDERS = np.stack([np.random.default_rng(k).permutation(REGISTERS) for k in range(REGISTERS)], 1)


def registers(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Registers of sorted hash sets laid end to end; one row of 16-bit values a set.

    The upper bits of a hash name its bucket, so the first value of each bucket
    in a sorted set is its smallest.  An empty bucket borrows from another, in an
    order that all sets share, so that small sets still fill every register in
    a way that depends on all their members.  An empty set has zeros.
    """
    table = np.zeros((len(offsets) - 1, REGISTERS), np.uint16)
    if not len(sets):
        return table
    owner = np.repeat(np.arange(len(table)), np.diff(offsets))
    bucket = (sets >> _U(64 - _BUCKET_BITS)).astype(np.int64)
    first = np.append(True, (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1]))
    low = np.maximum(sets[first] << _U(_BUCKET_BITS), _U(1))
    # frexp gives the place of the highest bit; a rounded-up value is put right.
    top = np.frexp(low.astype(np.float64))[1].astype(np.int64) - 1
    top -= ((low >> np.minimum(top, 63).astype(_U)) == 0) | (top > 63)
    mantissa = np.left_shift(low, (63 - top).astype(_U)) << _U(1) >> _U(64 - MANTISSA_BITS)
    value = ((63 - top).astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)
    full = np.zeros(table.shape, bool)
    full[owner[first], bucket[first]] = True
    table[owner[first], bucket[first]] = value
    row, column = np.nonzero(~full & (np.diff(offsets) > 0)[:, None])
    own = table.copy()
    for lenders in _LENDERS:
        lender = lenders[column]
        lent = full[row, lender]
        table[row[lent], column[lent]] = own[row[lent], lender[lent]]
        row, column = row[~lent], column[~lent]
        if not len(row):
            break
    return table


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less what chance agreement explains.

    Two different minima share a register value now and then.  For sets much
    larger than the number of registers that happens with a chance of about
    0.17 / 2**MANTISSA_BITS for each register, and less where sizes differ.
    """
    agree = (a == b).mean(axis=1)
    ratio = np.maximum(n_a, n_b) / np.maximum(1, np.minimum(n_a, n_b))
    chance = 0.169919487 / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Set size, a 128-bit digest of the shingle set and registers of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in slices(batch.column("text")):
                sets, offsets = shingle_sets(Words(data, at), words)
                table = registers(sets, offsets)
                sums = []
                for seed in (1, 2):
                    total = np.append(_U(0), np.cumsum(mix(sets + _U(seed))))
                    sums.append(pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)))
                rows = np.arange(len(table) + 1) * REGISTERS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(table)), pa.array(np.diff(offsets)), *sums, binary_column(table.ravel(), rows)],
                    ["doc_id", "n_shingles", "digest1", "digest2", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest1 long, digest2 long, registers binary"
    )


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    """Each text's shingle set as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in slices(batch.column("text")):
                sets, offsets = shingle_sets(Words(data, at), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(at) - 1), binary_column(sets, offsets)], ["id", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles binary")


def _bands(sketches: DataFrame) -> DataFrame:
    """A row for each band of each sketch: id, set size, and a key of band and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // BAND
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            table = table[:, : bands * BAND].reshape(-1, bands, BAND).astype(_U)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=_U), table.shape[:2])
            for k in range(BAND):
                keys = mix(keys + table[:, :, k])
            ids, sizes = (pa.array(np.repeat(batch.column(c).to_numpy(), bands)) for c in ("id", "n_shingles"))
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(keys.ravel().view(np.int64))], ["id", "size", "band"])

    return sketches.select("id", "n_shingles", "registers").mapInArrow(run, "id long, size long, band long")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """Links between two lists of sets, ``ones`` and ``others``, in each row.

    Sizes rule out most pairs, registers most of the rest; the full sets of those
    left are compared.  Two groups need one link only, so once it is found their
    other members are not compared.
    """
    share = percent / 100
    least = share - SLACK * (share * (1 - share) / REGISTERS) ** 0.5

    def side(lists: pa.Array, row: int) -> tuple:
        docs = lists[row].values
        table = np.frombuffer(b"".join(docs.field("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        return docs.field("id").to_pylist(), docs.field("label").to_numpy(), docs.field("size").to_numpy(), table, docs.field("set")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in range(batch.num_rows):
                ids, labels, sizes, tables, sets = side(batch.column("ones"), row)
                their_ids, their_labels, their_sizes, their_tables, their_sets = side(batch.column("others"), row)
                group = {label: label for label in (*labels.tolist(), *their_labels.tolist())}

                def top(label: int) -> int:
                    while group[label] != label:
                        group[label] = label = group[group[label]]
                    return label

                for i, size in enumerate(sizes.tolist()):
                    alike = 100 * np.minimum(size, their_sizes) >= percent * np.maximum(size, their_sizes)
                    near = np.flatnonzero(alike & (their_labels != labels[i]))
                    if not len(near):
                        continue
                    guess = estimate(their_tables[near], tables[i], their_sizes[near], np.full(len(near), size))
                    own = None
                    for k in np.argsort(-guess, kind="stable").tolist():
                        if guess[k] < least:
                            break
                        j = int(near[k])
                        if top(labels[i]) == top(their_labels[j]):
                            continue
                        own = np.frombuffer(sets[i].as_buffer(), _U) if own is None else own
                        other = np.frombuffer(their_sets[j].as_buffer(), _U)
                        at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                        common = int((own[at] == other).sum())
                        if 100 * common >= percent * (len(own) + len(other) - common):
                            found.append((ids[i], their_ids[j]))
                            group[top(labels[i])] = top(their_labels[j])
            ends = [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return pairs.select("ones", "others").mapInArrow(run, "a long, b long")


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """The rows whose lists ``ones`` and ``others`` hold a possible link between two groups.

    Sizes and registers decide, so the full sets needn't be there.  Returns the
    other columns, which are whole numbers.
    """
    share = percent / 100
    least = share - SLACK * (share * (1 - share) / REGISTERS) ** 0.5
    keys = [c for c in pairs.columns if c not in ("ones", "others")]

    def side(lists: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        docs = lists[row].values
        table = np.frombuffer(b"".join(docs.field("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        return docs.field("label").to_numpy(), docs.field("size").to_numpy(), table

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                labels, sizes, tables = side(batch.column("ones"), row)
                their_labels, their_sizes, their_tables = side(batch.column("others"), row)
                for label, size, table in zip(labels, sizes, tables):
                    alike = 100 * np.minimum(size, their_sizes) >= percent * np.maximum(size, their_sizes)
                    near = np.flatnonzero(alike & (their_labels != label))
                    if len(near) and (estimate(their_tables[near], table, their_sizes[near], np.full(len(near), size)) >= least).any():
                        keep[row] = True
                        break
            yield batch.select(keys).filter(pa.array(keep))

    return pairs.select(*keys, "ones", "others").mapInArrow(run, pairs.select(*keys).schema)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, hubs: int = 1, block: int = 256, crowd: int = 64) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles overlap by ``percent``.

    Expects ``doc_id`` and ``text``; other columns are ignored.  Returns for
    each row doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether the document is that one).  A null or empty text
    links with nothing.  Repeated rows fall in one group; a row without an id
    belongs to its text's group, but is never the one kept.

    Equal sets count once from the start.  A band that many sets share is not
    expanded into its pairs: in each of ``hubs`` passes a member is compared with one
    central member of its bands, which joins most of a group.  Groups that still
    meet in a band are then compared in full.  Where more than ``crowd`` groups
    meet, all that such bands connect is compared in blocks of ``block`` sets,
    which are dealt over the tasks.  No band and no group is cut short.
    """
    sketches = stored(sketch(docs, words))
    digest = ["digest1", "digest2", "n_shingles"]
    sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers"))
    )
    banded = _bands(sets)
    crowded = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(banded.join(crowded, "band"))
    candidates = members.select("id").distinct()
    full = stored(
        _shingles(docs.join(candidates.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"), words)
        .dropDuplicates(["id"])
        .join(sets.select("id", F.col("n_shingles").alias("size"), "registers"), "id")
        .select("id", "size", "registers", F.col("shingles").alias("set"))
    )
    label = candidates.select("id", F.col("id").alias("label"))
    links = used = None
    for _ in range(hubs):
        placed = members.join(label, "id")
        # Each band's hub is the member that meets most sets of other groups over all its
        # bands: the text from which many copies were made meets more than any copy does.
        here = placed.groupBy("band", "label").agg(F.count("*").alias("own"))
        there = here.groupBy("band").agg(F.sum("own").alias("all")).join(here, "band").select("band", "label", (F.col("all") - F.col("own")).alias("others"))
        placed = stored(placed.join(there.where("others > 0"), ["band", "label"]))
        weight = placed.groupBy("id").agg(F.sum("others").alias("met"))
        if used is not None:
            weight = weight.join(used, "id", "left_anti")
        rank = F.struct("met", F.xxhash64("id").alias("h"), "id", "label", "size")
        hub = stored(placed.join(weight, "id").groupBy("band").agg(F.max(rank).alias("hub")))
        now = hub.select("hub.id").distinct()
        used = now if used is None else used.unionByName(now)
        alike = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
        met = placed.join(hub, "band").where("label <> hub.label").where(alike).groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b"))
        # Of several hubs, a member is compared with the one that it meets in most bands.
        pairs = met.agg(F.count("*").alias("bands")).groupBy("a").agg(F.max(F.struct("bands", "b")).alias("best")).select("a", "best.b")
        docs_now = full.join(label, "id").select("id", F.array(F.struct(*full.columns, "label")).alias("docs"))
        ones, others = (docs_now.select(F.col("id").alias(k), F.col("docs").alias(v)) for k, v in (("a", "ones"), ("b", "others")))
        found = _linked(pairs.join(ones, "a").join(others, "b"), percent)
        found = stored(found)
        links = found if links is None else links.unionByName(found)
        label = _labels(candidates, links)

    # Groups that still share a band, and whose sizes there allow a link.
    placed = members.join(label, "id")
    groups = placed.groupBy("band", "label").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    meets = stored(groups.groupBy("band").agg(F.count("*").alias("groups")).where("groups > 1"))
    few = groups.join(meets.where(F.col("groups") <= crowd).select("band"), "band")
    other = few.select("band", *[F.col(c).alias(f"other_{c}") for c in ("label", "low", "high")])
    alike = (F.col("high") * 100 >= F.col("other_low") * percent) & (F.col("other_high") * 100 >= F.col("low") * percent)
    pairs = few.join(other, "band").where("label < other_label").where(alike).select("label", "other_label").distinct()
    # The smaller group is joined first, so that no row with a large one is moved again.
    total = label.groupBy("label").agg(F.count("*").alias("n"))
    pairs = pairs.join(total, "label").join(total.select(F.col("label").alias("other_label"), F.col("n").alias("m")), "other_label")
    ends = [F.when(F.col("n") <= F.col("m"), F.col(a)).otherwise(F.col(b)).alias(k) for k, a, b in (("x", "label", "other_label"), ("y", "other_label", "label"))]
    pairs = stored(pairs.select(*ends))
    labelled = full.join(label, "id")
    meeting = labelled.join(pairs.select(F.explode(F.array("x", "y")).alias("label")).distinct(), "label", "left_semi")
    blocks = _blocks(meeting.withColumn("key", F.col("label")), block)
    found = _between(pairs, blocks, percent)

    # Where many groups meet, their pairs would be too many rows: blocks are paired instead.
    packed = placed.join(meets.where(F.col("groups") > crowd).select("band"), "band")
    hub = packed.groupBy("band").agg(F.min("id").alias("b"))
    crowds = _labels(packed.select("id").distinct(), packed.join(hub, "band").select(F.col("id").alias("a"), "b"))
    blocks = _blocks(labelled.join(crowds.withColumnRenamed("label", "key"), "id"), block)
    same = blocks.select(F.col("key").alias("x"), F.col("key").alias("y")).distinct()
    links = links.unionByName(found).unionByName(_between(same, blocks, percent))
    label = _labels(candidates, links)

    group = sets.join(label, "id", "left").select(*digest, F.coalesce("label", "id").alias("component_id"))
    same = [sketches[c] == group[c] for c in digest]
    return (
        sketches.join(group, same, "left")
        .select("doc_id", sketches["n_shingles"], F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node's component, itself where it has no link."""
    found = connected_components(links).withColumnRenamed("node", "id")
    return stored(nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label")))


def _blocks(placed: DataFrame, block: int) -> DataFrame:
    """The sets under each ``key`` in lists of about ``block``, numbered by slot."""
    size = placed.groupBy("key").agg(F.count("*").alias("members"))
    slot = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / block)).alias("slot")
    doc = F.struct("id", "size", "registers", "set", "label")
    return stored(placed.join(size, "key").groupBy("key", slot).agg(F.collect_list(doc).alias("docs")))


def _between(pairs: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links between the blocks of keys ``x`` and ``y`` of each pair.

    Registers alone choose the pairs of blocks to which the full sets are sent.
    """
    spread = shuffle_partitions(pairs.sparkSession)
    small = blocks.withColumn("docs", F.transform("docs", lambda d: F.struct(d["label"].alias("label"), d["size"].alias("size"), d["registers"].alias("registers"))))

    def joined(rows: DataFrame, table: DataFrame, on_x: list[str], on_y: list[str]) -> DataFrame:
        ones = table.select(F.col("key").alias("x"), F.col("slot").alias("x_slot"), F.col("docs").alias("ones"))
        others = table.select(F.col("key").alias("y"), F.col("slot").alias("y_slot"), F.col("docs").alias("others"))
        return rows.join(ones, on_x).join(others, on_y)

    slots = blocks.select("key", "slot")
    turns = pairs.join(slots.toDF("x", "x_slot"), "x").join(slots.toDF("y", "y_slot"), "y").where("x <> y or x_slot <= y_slot")
    turns = turns.select("x", "x_slot", "y", "y_slot").repartition(spread)
    chosen = stored(_promising(joined(turns, small, ["x", "x_slot"], ["y", "y_slot"]), percent)).repartition(spread)
    return _linked(joined(chosen, blocks, ["x", "x_slot"], ["y", "y_slot"]), percent)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents, on pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words=2)
