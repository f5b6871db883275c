"""Near copies of documents by DartMinHash.

A text is a weighted set of five-word shingles, each weighing as often as it occurs. Darts
are thrown at the plane of weight and time, the same ones for every text: a dart that lands
in the region of one of its shingles hits one of the signature's coordinates, and the
earliest hit stays. Two signatures then agree on a coordinate with a probability equal to
the texts' weighted Jaccard similarity, at a cost that hardly depends on their length.
Texts that agree on a band of coordinates are compared with the most central one of them.
An exact join on rare shingles then finds every other pair that is similar enough, whether or
not its texts agree on a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.tables import read, written
from shelfscope.llm.words import find_words, mix, shingles, slices
from shelfscope.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Twelve bands of four coordinates miss 0.2 % of the pairs at a similarity of 0.8, which are left to the exact join.
BANDS, BAND_ROWS = 12, 4
#: Texts that share a shingle are paired in blocks of about this many.
BLOCK_TEXTS = 1000
#: Further texts that those of a bucket are compared with if the most central one leaves several groups.
MORE_LEADERS = 6

_STEP = np.uint64(0xA24BAED4963EE407)
_REPEAT = np.uint64(0x9FB21C651E98DF25)


def _times() -> Iterator[tuple[float, float]]:
    """Stretches of time in which darts are thrown: begin and length, doubling up to a half."""
    begin, length = 0.0, 2.0**-12
    while True:
        yield begin, length
        begin += length
        length = min(0.5, begin)


def _occurrence(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each one."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.searchsorted(ranked, ranked)
    return out


def dart_signatures(grams: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each text; texts without shingles get zeros.

    ``at`` delimits each text's shingle hashes. The n-th occurrence of a shingle covers the
    weights from n - 1 to n, so a text that repeats it more often contains the other's region.
    """
    texts = len(at) - 1
    text = np.repeat(np.arange(texts), np.diff(at))
    repeat = _occurrence(mix(grams + text.astype(np.uint64) * _STEP))
    region = mix(grams ^ (repeat.astype(np.uint64) * _REPEAT))
    out = np.zeros(texts * size, np.uint64)
    missing = np.where(np.diff(at) > 0, size, 0)
    for turn, (begin, length) in enumerate(_times()):
        open_ = missing[text] > 0
        text, region = text[open_], region[open_]
        if not len(text):
            return out.reshape(texts, size)
        cell = mix(region + np.uint64((turn + 1) * int(_STEP) % 2**64))
        few = np.exp(-length) * np.cumprod([1.0, *(length / i for i in range(1, 12))])
        darts = np.searchsorted(np.cumsum(few), (cell >> np.uint64(11)) * 2.0**-53)
        hit = np.flatnonzero(darts)
        hit = np.repeat(hit, darts[hit])
        nth = np.arange(len(hit)) - np.searchsorted(hit, hit)
        dart = mix(cell[hit] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC13FA9A902A6328F)) | np.uint64(1)
        where = text[hit] * size + ((dart >> np.uint64(1)) % np.uint64(size)).astype(np.int64)
        free = out[where] == 0
        dart, where = dart[free], where[free]
        late_first = np.argsort(mix(dart))[::-1]  # a dart's time within the stretch; the earliest is set last
        out[where[late_first]] = dart[late_first]
        missing -= np.bincount(np.unique(where) // size, minlength=texts)


def _buckets(signatures, bands: int, rows: int):
    """(bucket, key) for each band of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                grams, at = shingles(words.hash, words.first, SHINGLE_WORDS)
                found = signatures(grams, at, bands * rows).reshape(-1, bands, rows)
                bucket = mix((found * factor).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _STEP)
                some = np.diff(at) > 0
                bucket, key = bucket[some].view(np.int64), part.column("key").to_numpy(zero_copy_only=False)[some]
                yield pa.RecordBatch.from_arrays([pa.array(bucket.reshape(-1)), pa.array(np.repeat(key, bands))], names=["bucket", "key"])

    return run


def _first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key this task has not met before."""
    seen = np.empty(0, np.int64)
    for batch in batches:
        keys, first = np.unique(batch.column("key").to_numpy(zero_copy_only=False), return_index=True)
        new = ~np.isin(keys, seen)
        seen = np.concatenate([seen, keys[new]])
        yield batch.take(pa.array(np.sort(first[new])))


def weighted_similarity(left: pa.Array, right: pa.Array, repeats: bool = True) -> np.ndarray:
    """Jaccard similarity of the shingles of texts side by side, by number of occurrences on request."""
    sides = []
    for texts in (left, right):
        words = find_words(texts)
        grams, at = shingles(words.hash, words.first, SHINGLE_WORDS)
        pair = np.repeat(np.arange(len(texts)), np.diff(at))
        sides.append((mix(grams + pair.astype(np.uint64) * _STEP), pair))
    keys, first, which = np.unique(np.concatenate([s[0] for s in sides]), return_index=True, return_inverse=True)
    pair = np.concatenate([s[1] for s in sides])[first]
    split = len(sides[0][0])
    one, two = np.bincount(which[:split], minlength=len(keys)), np.bincount(which[split:], minlength=len(keys))
    if not repeats:
        one, two = np.minimum(one, 1), np.minimum(two, 1)
    shared, total = (np.bincount(pair, f(one, two), len(left)) for f in (np.minimum, np.maximum))
    return np.divide(shared, total, out=np.zeros(len(left)), where=total > 0)


def _compared(repeats: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                near = weighted_similarity(part.column("leader_text"), part.column("text"), repeats) >= SIMILARITY
                yield pa.RecordBatch.from_arrays([part.column("leader"), part.column("key"), pa.array(near)], names=["leader", "key", "near"])

    return run


def text_key(text: str = "text"):
    """Column: 64-bit hash of a text, null as empty. Fewer than one pair collides among six billion texts."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _similar(pairs: DataFrame, texts: DataFrame, repeats: bool) -> DataFrame:
    """``pairs`` (leader, key) with ``near``: whether the texts are similar enough."""
    leaders = texts.select(F.col("key").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.distinct().join(leaders, "leader").join(texts, "key").select("leader", "leader_text", "key", "text")
    return written(both.mapInArrow(_compared(repeats), "leader bigint, key bigint, near boolean"), "compared")


def _text_elements(texts: pa.Array, repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text and which text they are of, the n-th occurrence of one being an element of its own."""
    words = find_words(texts)
    grams, at = shingles(words.hash, words.first, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    repeat = _occurrence(mix(grams + text.astype(np.uint64) * _STEP))
    if not repeats:
        grams, text, repeat = (x[repeat == 0] for x in (grams, text, repeat))
    return mix(grams ^ (repeat.astype(np.uint64) * _REPEAT)), text


def _elements(repeats: bool):
    """(element, key, root, size) for each element of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                element, text = _text_elements(part.column("text"), repeats)
                key, root = (part.column(c).to_numpy(zero_copy_only=False)[text] for c in ("key", "root"))
                size = np.bincount(text, minlength=part.num_rows)[text]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (element.view(np.int64), key, root, size)], names=["element", "key", "root", "size"])

    return run


def _least_elements(repeats: bool):
    """(element, key, needed) for the elements of each text with the least hashes, about three tenths of them.

    Similar texts of n and m elements share at least ``SIMILARITY`` times the larger number, so the
    k-th least element they share is among the n - SIMILARITY * n + k least of the one, and likewise of the
    other. With ``spare`` as k, each has ``needed`` of these elements in common with the other.
    """
    shared = lambda size: np.ceil(SIMILARITY * size - 1e-6).astype(np.int64)
    spare = lambda size: 1 + size // 10

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_seen(batches):
            for part in slices(batch):
                element, text = _text_elements(part.column("text"), repeats)
                element = element[np.lexsort((element, text))]
                size = np.bincount(text, minlength=part.num_rows)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                least = place < (size - shared(size) + spare(size))[text]
                element, text = element[least], text[least]
                columns = (element.view(np.int64), part.column("key").to_numpy(zero_copy_only=False)[text], spare(shared(size))[text])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["element", "key", "needed"])

    return run


def _in_company(texts: DataFrame, repeats: bool) -> DataFrame:
    """(element, key, needed): the least elements that different ``texts`` (key, text) have in common."""
    least = written(texts.mapInArrow(_least_elements(repeats), "element bigint, key bigint, needed bigint"), "least")
    return written(least.join(_across(least.withColumnRenamed("key", "root")).select("element"), "element"), "company")


def _enough(company: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of the texts with as many elements in ``company`` as a text with a near copy has."""
    return company.groupBy(*keys).agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("n >= needed").select(*keys)


def _across(elements: DataFrame) -> DataFrame:
    """(element, n) for the elements that texts of different roots hold."""
    return elements.groupBy("element").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("element", "n")


def _candidates(texts: DataFrame, repeats: bool) -> DataFrame:
    """(leader, key): all pairs among ``texts`` (key, text, root) of different roots that can be similar enough.

    Every text's elements are put in one order, the rarest first. Two similar texts share so
    many elements that the first shared one has enough of them from there to the end
    (``rest``) in both; so only texts that meet in an early, rare element make a pair.
    """
    elements = texts.mapInArrow(_elements(repeats), "element bigint, key bigint, root bigint, size bigint")
    from_end = Window.partitionBy("key").orderBy(F.desc("n"), F.desc("element"))
    early = elements.join(_across(elements), "element").withColumn("rest", F.row_number().over(from_end)).drop("n")
    early = written(early.where(F.col("rest") >= SIMILARITY * F.col("size") - 1e-6), "early")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    early = early.join(_across(early), "element").withColumn("own", F.pmod(F.xxhash64("key"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    share = SIMILARITY / (1 + SIMILARITY)
    longer = early.select(F.col("element").alias("l_element"), F.col("own").alias("l_i"), F.col("other").alias("l_j"), *(F.col(c).alias(f"l_{c}") for c in ("key", "root", "size", "rest")))
    shorter = early.where(F.col("rest") >= 2 * share * F.col("size") - 1e-6).select("element", F.col("other").alias("i"), F.col("own").alias("j"), "key", "root", "size", "rest")
    enough = F.least("l_rest", "rest") >= share * (F.col("l_size") + F.col("size")) - 1e-6
    once = F.struct("l_size", "l_key") > F.struct("size", "key")
    same = (F.col("l_element") == F.col("element")) & (F.col("l_i") == F.col("i")) & (F.col("l_j") == F.col("j"))
    return longer.join(shorter, same & (F.col("l_root") != F.col("root")) & once & enough).select(F.col("l_key").alias("leader"), "key")


def near_copy_links(texts: DataFrame, signatures=dart_signatures, bands: int = BANDS, rows: int = BAND_ROWS, repeats: bool = True) -> DataFrame:
    """(leader, key) links between the near copies among ``texts`` (key, text).

    ``signatures`` makes each text's ``bands`` x ``rows`` coordinates from its shingles;
    ``repeats`` says whether the exact comparison counts a shingle as often as it occurs.

    In each bucket of texts that agree on a band, all are compared with one leader, not with
    each other: the text that shares the most buckets with others, as an original does
    whose copies differ in different places. A bucket whose texts are then linked, directly or
    through others, is settled. In all other buckets a few more texts lead, which links most of what
    belongs together. Then all texts that can have a near copy outside their group are joined exactly
    across the groups. So two near copies always end up linked, whether they share a bucket or not.
    """
    ship_package(texts.sparkSession)
    buckets = texts.mapInArrow(_buckets(signatures, bands, rows), "bucket bigint, key bigint").distinct()
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(buckets.join(sizes, "bucket"), "buckets")
    central = shared.groupBy("key").agg(F.sum("size").alias("others"))
    leaders = shared.join(central, "key").groupBy("bucket").agg(F.max(F.struct("others", "key"))["key"].alias("leader"))
    members = shared.join(leaders, "bucket").where("key != leader").select("leader", "key")
    company = _in_company(texts, repeats)
    compared = central.select("key").unionByName(_enough(company, "key")).distinct()
    texts = written(texts.mapInArrow(_first_seen, texts.schema).join(compared, "key").dropDuplicates(["key"]), "texts")

    links = _similar(members, texts, repeats).where("near").select("leader", "key")
    rooted = shared.where("size > 2").join(connected_components(links), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsettled = written(rooted.join(mixed, "bucket").select("bucket", "key", "root"), "unsettled")
    drawn = [F.min_by(F.struct(F.col("key").alias("leader"), F.col("root").alias("led")), F.xxhash64("key", F.lit(i))) for i in range(MORE_LEADERS)]
    others = unsettled.groupBy("bucket").agg(F.array(*drawn).alias("drawn")).select("bucket", F.inline("drawn"))
    links = links.unionByName(_similar(unsettled.join(others, "bucket").where("root != led").select("leader", "key"), texts, repeats).where("near").select("leader", "key"))
    company = company.join(connected_components(links), "key", "left").withColumn("root", F.coalesce("root", "key"))
    apart = _enough(company.join(_across(company).select("element"), "element"), "key", "root")
    more = _similar(_candidates(texts.join(written(apart, "apart"), "key"), repeats), texts, repeats)
    return links.unionByName(more.where("near").select("leader", "key"))


def near_copy_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, root) for the texts of ``docs`` that are near copies of another; see ``text_key``.

    Equal texts share a key and need no link. Texts without words, null ones included, are
    near copies only of equal texts.
    """
    return connected_components(near_copy_links(docs.select(text_key(text).alias("key"), F.col(text).alias("text"))))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies among ``docs`` (doc_id, text): that of the smallest id."""
    keyed = docs.withColumn("_key", text_key())
    own = keyed.select("doc_id", "_key").join(near_copy_classes(docs).withColumnRenamed("key", "_key"), "_key", "left")
    first = own.groupBy(F.coalesce("root", "_key").alias("root")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first"))
    first = first.select(F.col("first._key").alias("_key"), F.col("first.doc_id").alias("_id"))
    return keyed.join(first, "_key").where(F.col("doc_id").eqNullSafe(F.col("_id"))).dropDuplicates(["_key"]).select(*docs.columns)


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Each document's class of near copies, named by the smallest document id in it."""
    docs = read(spark, path, "documents")
    roots = near_copy_classes(docs)
    own = docs.select("doc_id", text_key().alias("key")).join(roots, "key", "left")
    own = written(own.select("doc_id", F.coalesce("root", "key").alias("root")), "classes")
    classes = own.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return own.join(classes, "root").select("doc_id", "class_id", "class_size")
