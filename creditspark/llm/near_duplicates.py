"""Near-duplicate documents: SuperMinHash signatures, banding, parity sketches, exact verification, union-find."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.components import connected_components
from creditspark.llm.shingles import mixed, shingle_sets, super_minhash
from creditspark.llm.storage import stored
from creditspark.llm.text_batches import release_memory, text_blocks

#: 32 bands of 5 rows: a pair at similarity 0.8 shares no band once in 300,000 pairs.
BANDS, ROWS = 32, 5
#: The smallest prime that has room for the bands.
SLOTS = 163
#: Bytes of text whose shingles are held at a time.
SHINGLE_BYTES = 2 << 20
#: Shingles, over all sets, on either side of a block that one task compares.
BLOCK_SHINGLES = 1 << 16
#: Sketches on either side of such a block, and 64-bit words in a sketch.
BLOCK_SKETCHES, SKETCH_WORDS = 1 << 12, 8
#: Bits of the table that tells which ids may be among the wanted ones.
FILTER_BITS = 1 << 24


def may_be_listed(rows: DataFrame, id_column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may be among ``ids``, and those whose id surely is not.

    Only the first part has to be joined, so most texts need no shuffle where few
    ids are listed.  The ids are hashed to the bits of a table that goes to every
    executor; it has at most ``FILTER_BITS`` bits, however many ids there are.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    place = lambda column: (bit(column) % 64).cast("int")
    words = (ids.toDF("id").groupBy(F.floor(bit("id") / 64).alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place("id"))).alias("_bits")))
    told = rows.withColumn("_word", F.floor(bit(id_column) / 64)).join(F.broadcast(stored(words, "listed")), "_word", "left")
    listed = F.coalesce(F.getbit("_bits", place(id_column)) == 1, F.lit(False))
    return told.where(listed).select(rows.columns), told.where(~listed).select(rows.columns)


def _digests(text: np.ndarray, shingle: np.ndarray, n: int) -> list[pa.Array]:
    """Two digests of each text's whole shingle set."""
    digests = []
    for seed in (1, 2):
        digest = np.zeros(n, np.uint64)
        np.add.at(digest, text, mixed(shingle * np.uint64(2 * seed + 1) + np.uint64(seed)))
        digests.append(pa.array(digest.view(np.int64)))
    return digests


def parity_sketches(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """``n x SKETCH_WORDS`` words: each bit says whether an odd number of a text's shingles hash to it.

    A shingle that two sets share changes the same bit of both, so two sketches
    differ in at most as many bits as there are shingles in only one of the sets.
    """
    bit = mixed(shingle + np.uint64(3)) % np.uint64(64 * SKETCH_WORDS)
    words = np.zeros(n * SKETCH_WORDS, np.uint64)
    np.bitwise_xor.at(words, text * SKETCH_WORDS + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return words.reshape(n, SKETCH_WORDS)


def _lists(rows: np.ndarray) -> pa.Array:
    """Each row of a table of 64-bit words as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                    pa.array(rows.ravel().view(np.int64)))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: id, set size, two digests of the whole set, the hash of each band, and the set's sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), SHINGLE_BYTES):
                n = end - first
                text, shingle = shingle_sets(data, offsets, size)
                signature = super_minhash(text, shingle, n, SLOTS)[:, :BANDS * ROWS].reshape(n, BANDS, ROWS)
                band = np.zeros((n, BANDS), np.uint64)
                for row in range(ROWS):
                    band = mixed(band * np.uint64(31) + signature[:, :, row])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.bincount(text, minlength=n)), *_digests(text, shingle, n),
                    _lists(band), _lists(parity_sketches(text, shingle, n))],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands", "sketch"])
        release_memory()

    return docs.mapInArrow(sign, T.StructType([
        T.StructField("id", docs.schema[0].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("digest_a", T.LongType()), T.StructField("digest_b", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType()))]))


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)``: the whole shingle set of each text whose id is ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), SHINGLE_BYTES):
                text, shingle = shingle_sets(data, offsets, size)
                bounds = np.searchsorted(text, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingle.view(np.int64)))], ["id", "shingles"])
        release_memory()

    wanted = stored(wanted.toDF("id").distinct(), "wanted")
    found = may_be_listed(docs, "id", wanted)[0].join(wanted, "id", "left_semi").mapInArrow(sets, T.StructType([
        T.StructField("id", docs.schema[0].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))]))
    return stored(found, "sets")


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)``, other columns kept, whose sizes and sketches do not rule out that they are similar enough.

    Sets of S shingles together and D in only one of them have a similarity of
    (S - D) / (S + D).  Sizes and sketches show the least that D can be.
    """
    side = lambda x: classes.select(F.col("class").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    differing = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS))
    apart = F.greatest(differing.cast("long"), F.abs(F.col("size_a") - F.col("size_b")))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((F.col("size_a") + F.col("size_b")) * (100 - percent) >= apart * (100 + percent)).select(pairs.columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(shared * 100 >= union * percent).select("a", "b"))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose two sides are not in one component yet."""
    return (pairs.join(components.toDF("a", "part_a"), "a", "left").join(components.toDF("b", "part_b"), "b", "left")
            .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b"))


def _ragged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a table's sets, one set after another, and the size of each set."""
    sets = table.column("shingles").combine_chunks()
    return sets.flatten().to_numpy(), sets.value_lengths().to_numpy()


def joining_links(loose: pa.Table, members: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Row numbers ``(loose, member)`` of links that join different parts.

    Every loose set is compared with every member.  Parts joined by one link
    count as one from then on, so the links form a forest over the parts: fewer
    than there are rows, however many pairs are similar.
    """
    found = []
    if not len(loose) or not len(members):
        return found
    (asked, asked_sizes), (held, held_sizes) = _ragged(loose), _ragged(members)
    codes = np.unique(np.concatenate([asked, held]), return_inverse=True)[1]
    asked, held = np.split(codes[:len(asked)], np.cumsum(asked_sizes)[:-1]), codes[len(asked):]
    part = np.unique(np.concatenate([t.column("part").to_numpy() for t in (loose, members)]), return_inverse=True)[1]
    own, other = part[:len(loose)], part[len(loose):]
    starts = np.cumsum(held_sizes) - held_sizes
    inside = np.zeros(codes.max() + 1, np.int32)
    for row, codes_here in enumerate(asked):
        inside[codes_here] = 1
        shared = np.add.reduceat(inside[held], starts).astype(np.int64)
        inside[codes_here] = 0
        near = np.flatnonzero((shared * 100 >= (held_sizes + len(codes_here) - shared) * percent) & (other != own[row]))
        joined, first = np.unique(other[near], return_index=True)
        found += [(row, int(member)) for member in near[first]]
        part[np.isin(part, joined)] = own[row]
    return found


def plausible_rows(loose: pa.Table, members: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which loose and which member rows may be similar enough to a row of another part on the other side, by size and sketch."""
    asked, held = np.zeros(len(loose), bool), np.zeros(len(members), bool)
    if not len(loose) or not len(members):
        return asked, held
    (sketches, sizes, part), (others, other_sizes, other_part) = (
        (t.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS), t.column("n_shingles").to_numpy(),
         t.column("part").to_numpy()) for t in (loose, members))
    for row in range(len(loose)):
        differing = np.bitwise_count(others ^ sketches[row]).sum(axis=1, dtype=np.int64)
        apart = np.maximum(differing, np.abs(other_sizes - sizes[row]))
        near = ((other_sizes + sizes[row]) * (100 - percent) >= apart * (100 + percent)) & (other_part != part[row])
        asked[row] = near.any()
        held |= near
    return asked, held


def _across(parts: DataFrame, weight: str, most: int, values: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
            result: T.StructType) -> DataFrame:
    """Compare classes of different parts in each band's bucket: those outside its largest part with all its classes.

    Both sides are dealt into blocks of about ``most`` by ``weight``, by a hash,
    and ``compare`` gets the ``values`` of two blocks at a time.
    """
    bucket = ["band", "value"]
    blocks = lambda total: F.ceil(total / most).cast("int")
    mixed_buckets = (parts.groupBy(*bucket, "part").agg(F.sum(weight).alias("weight")).groupBy(*bucket)
                     .agg(F.max_by("part", F.struct("weight", "part")).alias("main"),
                          F.sum("weight").alias("weight"), F.max("weight").alias("main_weight"))
                     .where("weight > main_weight")
                     .select(*bucket, "main", blocks(F.col("weight")).alias("member_blocks"),
                             blocks(F.col("weight") - F.col("main_weight")).alias("loose_blocks")))
    members = stored(parts.join(mixed_buckets, bucket), "mixed")
    own = lambda count: F.pmod(F.xxhash64("class"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    key = [*bucket, "member_block", "loose_block"]

    def side(rows: DataFrame, member_block: Column, loose_block: Column) -> DataFrame:
        rows = rows.withColumn("member_block", member_block).withColumn("loose_block", loose_block)
        rows = rows.select(*key, "class", "part").join(values, "class")
        return rows.toDF(*rows.columns).groupBy(key)

    return (side(members.where("part <> main"), every("member_blocks"), own("loose_blocks"))
            .cogroup(side(members, own("member_blocks"), every("loose_blocks"))).applyInArrow(compare, result))


def _links_across(shared: DataFrame, components: DataFrame, classes: DataFrame, docs: DataFrame, size: int,
                  percent: int) -> DataFrame:
    """Links between classes that share a band but are in different components so far.

    Sketches first tell which classes may have such a link in a bucket; only
    their whole sets are then compared.  Only links leave a block, never pairs.
    """
    parts = (shared.select("band", "value", "class", "n_shingles").join(components.toDF("class", "part"), "class", "left")
             .withColumn("part", F.coalesce("part", "class")).withColumn("one", F.lit(1)))
    kind = classes.schema["class"].dataType

    def sift(loose: pa.Table, members: pa.Table) -> pa.Table:
        return pa.concat_tables(t.filter(pa.array(near)).select(["band", "value", "class"])
                                for t, near in zip((loose, members), plausible_rows(loose, members, percent)))

    def compare(loose: pa.Table, members: pa.Table) -> pa.Table:
        found = np.array(joining_links(loose, members, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": loose.column("class").take(found[:, 0]), "b": members.column("class").take(found[:, 1])})

    near = stored(_across(parts, "one", BLOCK_SKETCHES, classes.select("class", "n_shingles", "sketch"), sift,
                          shared.select("band", "value", "class").schema).distinct(), "near")
    pair = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    if near.isEmpty():
        return docs.sparkSession.createDataFrame([], pair)
    sets = _sets(docs, near.select("class"), size).withColumnRenamed("id", "class")
    # Near copies meet in many bands: of buckets with the same classes, one is enough.
    digests = [F.bit_xor(F.xxhash64("class", F.lit(seed))).alias(f"digest_{seed}") for seed in (1, 2)]
    once = (near.groupBy("band", "value").agg(F.count("*").alias("size"), *digests).groupBy("size", "digest_1", "digest_2")
            .agg(F.min(F.struct("band", "value")).alias("bucket")).select("bucket.*"))
    near = near.join(once, ["band", "value"], "left_semi")
    return stored(_across(parts.join(near, ["band", "value", "class"], "left_semi"), "n_shingles", BLOCK_SHINGLES, sets, compare, pair),
                  "links")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    One row per input row: ``id_column``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the row bears that id).

    Rows with equal sets form one class first, so copies cost no comparison.
    Classes that share a band are compared in stars, not in all pairs: first
    each with the centre it shares most bands with, then with its other centres,
    and last, where a band still holds several components, across those, in
    blocks.  Every pair of a band is thus compared or already joined; none is capped.
    Whole sets are compared only where set sizes and sketches leave a link possible.

    Texts that are null, empty or blank have no shingles and are linked with
    nothing.  A repeated row is a copy of itself: all its rows get the same
    result.  A row without an id is linked with nothing and has a null
    component; other columns are not read, and an empty table gives no rows.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(_signatures(docs, shingle_words), "signatures")
    key = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(key)
                     .agg(F.min("id").alias("class"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    members = classes.select(F.posexplode("bands").alias("band", "value"), "class", "n_shingles")
    centres = (members.groupBy("band", "value")
               .agg(F.min_by("class", F.xxhash64("class", "band")).alias("centre"), F.count("*").alias("size"))
               .where("size > 1").drop("size"))
    shared = stored(members.join(centres, ["band", "value"]), "buckets")
    stars = (shared.where("class <> centre").groupBy(F.col("class").alias("a"), F.col("centre").alias("b"))
             .agg(F.count("*").alias("votes")))
    stars = stored(_plausible(stars, classes, percent), "stars")
    sets = _sets(docs, stars.select("a").union(stars.select("b")), shingle_words)

    nearest = stars.groupBy("a").agg(F.max_by("b", F.struct("votes", "b")).alias("b"))
    links = stored(_confirmed(nearest, sets, percent), "links")
    components = connected_components(links)
    others = _apart(stars.join(nearest, ["a", "b"], "left_anti").select("a", "b"), components)
    more = stored(_confirmed(others, sets, percent), "links")
    if not more.isEmpty():
        links = links.union(more)
        components = connected_components(links)

    rest = _links_across(shared, components, classes, docs, shingle_words, percent)
    if not rest.isEmpty():
        components = connected_components(links.union(rest))

    named = classes.select(*key, "class").join(components.toDF("class", "component"), "class", "left")
    named = named.select(*key, F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", *key).join(named, key, "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _one_of_each_set(documents: DataFrame, id_column: str, text_column: str, size: int = 5) -> DataFrame:
    """One row for each id and shingle set; rows with neither an id nor a shingle all stay."""
    at = documents.columns.index(text_column)
    key = ["set_size", "set_digest_a", "set_digest_b"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(at), SHINGLE_BYTES):
                text, shingle = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays([
                    *batch.slice(first, end - first).columns, pa.array(np.bincount(text, minlength=end - first)),
                    *_digests(text, shingle, end - first)], [*batch.schema.names, *key])
        release_memory()

    told = documents.mapInArrow(digest, T.StructType([*documents.schema, *(T.StructField(k, T.LongType()) for k in key)]))
    alone = F.col(id_column).isNull() & (F.col("set_size") == 0)
    return told.where(~alone).dropDuplicates([id_column, *key]).union(told.where(alone)).drop(*key)


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that ``near_duplicate_groups`` keeps: one id of each group.

    Of repeated rows with one id, one stays, and so does one of the rows without
    an id that have equal shingle sets.
    """
    groups = stored(near_duplicate_groups(documents, id_column, text_column), "groups")
    dropped = groups.where("not kept").select(id_column)
    unsure, others = may_be_listed(documents, id_column, dropped)
    kept = unsure.join(dropped, id_column, "left_anti").select(documents.columns).union(others)
    unclear = stored(groups.where("kept").groupBy(id_column).agg(F.count("*").alias("rows"))
                     .where((F.col("rows") > 1) | F.col(id_column).isNull()).select(id_column), "unclear")
    if unclear.isEmpty():
        return kept
    again = kept.join(unclear, id_column, "left_semi").select(documents.columns).union(kept.where(F.col(id_column).isNull()))
    return (kept.where(F.col(id_column).isNotNull()).join(unclear, id_column, "left_anti").select(documents.columns)
            .union(_one_of_each_set(again, id_column, text_column)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` by the similarity of their two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
