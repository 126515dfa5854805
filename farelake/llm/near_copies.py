"""Exact similarity join on word shingles, by prefixes of token combinations.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
``percent``/100. The steps:

1. Documents with equal sets are one set from here on.
2. One text of each set goes to a bucket, which sends the shingles on. Spark brings equal
   shingles together and sorts them into classes: single (in one set), rare
   (in up to ``RARE`` sets) and frequent. A set with too many single shingles can't link.
3. The others are indexed. Shingles are ordered by class, then by hash; two sets that link
   share one within their prefixes. A rare shingle is a key by itself. Frequent ones are keys by
   themselves in small sets; in larger ones they are dealt into more classes than two linked
   sets can differ in, and each key combines all of a set's shingles in one class. Prefixes are
   extended to as many classes as are needed for one to be equal.
4. Sets that share keys form clusters. Within a cluster all similarities are computed, as
   products of matrices, by one task per pair of blocks. Only enough links to connect each
   component leave the task, so a group of thousands of near copies never becomes its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .parcels import parts_for, squeeze, unsqueeze
from .storage import saved, small_batches
from .words import GATHER_BYTES, mix, powers, slices, text_of, windows, words_of

RARE = 32
SINGLE_KEYS = 256  # up to this size, frequent shingles are keys by themselves
BLOCK = 1024
UNIT_SETS = 400
PART_CHARS = 8_000_000  # text whose shingles one task handles, by document and by hash
_LOW = 40  # bits of a shingle's hash that travel; the part of the hash space adds the others
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all documents, each document's first one, and a hash of each set.

    With fewer words than ``shingle``, the whole sequence is one; without words there is none.
    """
    found, sizes = [], []
    for piece in slices(batch):
        words = words_of(text_of(piece.column("text")), lower=True)
        hashes, begin = windows(words, shingle)
        first = np.searchsorted(begin, words.first)
        count = np.diff(words.first)
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], count)
        sums = np.append(np.uint64(0), np.cumsum(words.hashes * powers(_ODD, int(count.max(initial=0)))[place], dtype=np.uint64))
        whole = mix(sums[words.first[1:]] - sums[words.first[:-1]] + count.astype(np.uint64))
        # Plain sorts take a fraction of the time that np.unique takes for each short document.
        for a, b in zip(first[:-1], first[1:]):
            hashes[a:b].sort()
        new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        new[first[:-1][first[:-1] < first[1:]]] = True
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            own = hashes[a:b][new[a:b]] if b > a else whole[i : i + 1][: count[i]]
            found.append(own)
            sizes.append(len(own))
    first = np.append(0, np.cumsum(sizes, dtype=np.int64))
    tokens = np.concatenate([np.zeros(0, np.uint64), *found])
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens ^ _ODD), dtype=np.uint64))
    return tokens, first, (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _describe(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, size=GATHER_BYTES)):
            _, first, sets = shingle_sets(batch, shingle)
            columns = [batch.column("doc_id"), batch.column("tie"), pa.array(np.diff(first)), pa.array(sets)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "tie", "n_shingles", "set"])

    return run


def narrow(tokens: np.ndarray) -> bytes:
    """The low ``_LOW`` bits of each token."""
    return np.ascontiguousarray(tokens).view(np.uint8).reshape(-1, 8)[:, : _LOW // 8].tobytes()


def widen(value: bytes) -> np.ndarray:
    """What ``narrow`` kept, as int64."""
    raw = np.frombuffer(value, np.uint8).reshape(-1, _LOW // 8)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, : _LOW // 8] = raw
    return wide.view(np.int64).reshape(-1)


def _bodies(shingle: int, buckets: int):
    """One compressed text for every set of a batch, dealt by the hash of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in (piece for whole in batches for piece in slices(whole, size=GATHER_BYTES)):
            _, first, sets = shingle_sets(batch, shingle)
            one = np.unique(sets, return_index=True)[1]
            one = one[np.diff(first)[one] > 0]
            body = [pack.compress(t.encode()) for t in batch.column("text").take(pa.array(one)).to_pylist()]
            columns = [pa.array((sets[one] % buckets).astype(np.int32)), pa.array(sets[one]), pa.array(body, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "set", "body"])

    return run


def _send(shingle: int, parts: int, rare: int):
    """The shingles of a bucket's sets, by part of the hash space.

    A set is named by its bucket and its place among the bucket's sets, in order of their
    hashes. That takes about a byte where the hash itself would take eight, for every part that
    a set has shingles in. A shingle that more than ``rare`` sets of the bucket own is frequent
    already: one mark goes to its part, and its owners' lists (without ``marks``) pass through.
    """

    def run(table: pa.Table) -> pa.Table:
        unpack, home = zstandard.ZstdDecompressor(), table.column("bucket")[0].as_py()
        _, one = np.unique(table.column("set").to_numpy(), return_index=True)
        texts = pa.array([unpack.decompress(t) for t in table.column("body").take(pa.array(one)).to_pylist()], pa.binary())
        tokens, first, _ = shingle_sets(pa.RecordBatch.from_arrays([texts], names=["text"]), shingle)
        owner = np.repeat(np.arange(len(one)), np.diff(first))
        ordered = np.sort(tokens)
        begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        hot = ordered[begin][np.diff(np.append(begin, len(ordered))) > rare]
        part = ((tokens >> np.uint64(_LOW)) % np.uint64(parts)).astype(np.int32)
        known = np.isin(tokens, hot) if len(hot) else np.zeros(len(tokens), bool)
        hot_part = ((hot >> np.uint64(_LOW)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        out = []
        for settled in (False, True):
            mine = order[known[order] == settled]
            cuts = np.flatnonzero(np.append(True, part[mine][1:] != part[mine][:-1])) if len(mine) else []
            for a, b in zip(cuts, [*cuts[1:], len(mine)]):
                own = mine[a:b]
                start = np.flatnonzero(np.append(True, owner[own][1:] != owner[own][:-1]))
                owners = squeeze(owner[own[start]], np.diff(np.append(start, len(own))))
                marks = None if settled else narrow(hot[hot_part == part[own[0]]])
                out.append((int(part[own[0]]), home, owners, narrow(tokens[own]), marks))
        none = np.zeros(0, np.int64)
        out += [(int(p), home, squeeze(none, none), b"", narrow(hot[hot_part == p])) for p in np.setdiff1d(hot_part, part[~known])]
        names = {"part": pa.int32(), "bucket": pa.int32(), "owners": pa.binary(), "tokens": pa.binary(), "marks": pa.binary()}
        return pa.table({n: pa.array([o[i] for o in out], t) for i, (n, t) in enumerate(names.items())})

    return run


def _classify(rare: int):
    """Find the shared shingles of one part of the hash space, rare and frequent ones, and send
    them back to the buckets of their sets."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py() if len(table) else 0
        loose, settled, marks = [], [], [np.zeros(0, np.int64)]
        for row in table.select(["bucket", "owners", "tokens", "marks"]).to_pylist():
            place, count = unsqueeze(row["owners"], 2)
            pair = (np.repeat(place | (row["bucket"] << 32), count), widen(row["tokens"]))
            (settled if row["marks"] is None else loose).append(pair)
            marks.append(widen(row["marks"] or b""))
        join = lambda pairs, k: np.concatenate([np.zeros(0, np.int64), *(p[k] for p in pairs)])
        hot = np.unique(np.concatenate(marks))
        owner, token = join(loose, 0), join(loose, 1)
        order = np.argsort(token)
        owner, token = owner[order], token[order]
        equal = token[1:] == token[:-1]
        some = np.append(equal, False) | np.append(False, equal) if len(token) else np.zeros(0, bool)
        if len(hot):
            some |= np.isin(token, hot)
        owner, token = owner[some], token[some]
        order = np.lexsort((owner, token))
        owner, token = owner[order], token[order]
        new = np.append(True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1]))[: len(token)]
        owner, token = owner[new], token[new]
        _, index, count = np.unique(token, return_inverse=True, return_counts=True)
        count = count[index] if len(token) else count
        frequent = (count > rare) | np.isin(token, hot)
        shared = (count > 1) | frequent
        owner = np.concatenate([owner[shared], join(settled, 0)])
        token = np.concatenate([token[shared], join(settled, 1)])
        frequent = np.append(frequent[shared], np.ones(len(owner) - int(shared.sum()), bool))
        group = owner >> 32
        order = np.lexsort((frequent, owner))
        owner, token, frequent, group = owner[order], token[order], frequent[order], group[order]
        out = []
        cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
        for a, b in zip(cuts, np.append(cuts[1:], len(group))):
            begin = a + np.flatnonzero(np.append(True, (np.diff(owner[a:b]) != 0) | (frequent[a + 1 : b] != frequent[a : b - 1])))
            runs = squeeze(owner[begin] & 0xFFFFFFFF, np.diff(np.append(begin, b)), frequent[begin])
            out.append((int(group[a]), part, runs, narrow(token[a:b])))
        names = {"bucket": pa.int32(), "part": pa.int32(), "runs": pa.binary(), "tokens": pa.binary()}
        return pa.table({n: pa.array([o[i] for o in out], t) for i, (n, t) in enumerate(names.items())})

    return run


def bands(percent: int, size: int) -> list[int]:
    """Upper ends of size bands; linked sets lie in the same band or in neighbouring ones."""
    out = [1]
    while out[-1] < size:
        out.append(max(out[-1] + 1, out[-1] * 100 // percent))
    return out


def keys_of(size: int, rare: np.ndarray, frequent: np.ndarray, percent: int, single: int = SINGLE_KEYS) -> np.ndarray:
    """Index keys of a set with ``size`` shingles, of which ``rare`` and ``frequent`` are shared.

    Any two sets that link, and aren't equal, have a key in common.
    """
    need = -(-percent * size // 100)
    prefix = len(rare) + len(frequent) - need + 1  # after the single shingles, which come first
    if prefix < 1:
        return np.zeros(0, np.int64)
    scrambled = lambda x: mix(x.astype(np.uint64))
    rare, frequent = np.sort(scrambled(rare)), np.sort(scrambled(frequent))
    keys = [rare[:prefix]]
    if prefix > len(rare):
        ends = bands(percent, size)
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
        for end in ends[-2:]:
            if end <= single:
                keys.append(frequent[: prefix - len(rare)])
                continue
            differ = (100 - percent) * end // percent  # most shingles in which two linked sets differ
            dealt = frequent % np.uint64(5 * differ // 2)
            order = np.argsort(dealt, kind="stable")
            start = np.flatnonzero(np.append(True, np.diff(dealt[order]) != 0))[: differ + 1 + 1]
            sums = np.append(np.uint64(0), np.cumsum(mix(frequent[order] ^ _ODD), dtype=np.uint64))
            stop = np.append(start[1:], len(order))
            combined = sums[stop] - sums[start] + dealt[order[start]] * _ODD + np.uint64(end)
            keys.append(mix(combined[: differ + 1]))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _index(percent: int, single: int):
    def run(sets: pa.Table, shared: pa.Table) -> pa.Table:
        owner, token, frequent = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for row in shared.to_pylist():
            place, count, kind = unsqueeze(row["runs"], 3)
            owner.append(np.repeat(place, count))
            frequent.append(np.repeat(kind.astype(bool), count))
            token.append(widen(row["tokens"]) | (row["part"] << _LOW))
        owner, token, frequent = (np.concatenate(x) for x in (owner, token, frequent))
        order = np.argsort(owner, kind="stable")
        owner, token, frequent = owner[order], token[order], frequent[order]
        own, size, node = (sets.column(c).to_numpy() for c in ("set", "n_shingles", "node"))
        place = np.unique(own, return_inverse=True)[1]
        begin, end = np.searchsorted(owner, place), np.searchsorted(owner, place, "right")
        out = []
        for i in np.flatnonzero(100 * (end - begin) >= percent * size):
            mine, often = token[begin[i] : end[i]], frequent[begin[i] : end[i]]
            rare, often = np.unique(mine[~often]), np.unique(mine[often])
            keys = keys_of(int(size[i]), rare, often, percent, single)
            if len(keys):
                out.append((node[i], size[i], np.concatenate([rare, often]).tobytes(), keys))
        names = {"node": pa.int64(), "n_shingles": pa.int64(), "tokens": pa.binary(), "keys": pa.list_(pa.int64())}
        return pa.table({n: pa.array([o[i] for o in out], t) for i, (n, t) in enumerate(names.items())})

    return run


def links(sizes: np.ndarray, tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of some sets link: a square boolean matrix."""
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros((len(tokens),) * 2, np.float32)
    width = 2048
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(tokens), width), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _connect(percent: int):
    def run(table: pa.Table) -> pa.Table:
        cluster, node, size = (table.column(c).to_numpy() for c in ("cluster", "node", "n_shingles"))
        tokens = table.column("tokens").to_pylist()
        order = np.lexsort((node, cluster))
        src, dst = [], []
        cuts = np.flatnonzero(np.append(True, np.diff(cluster[order]) != 0))
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            own = order[a:b]
            linked = links(size[own].astype(np.float32), [np.frombuffer(tokens[i], np.int64) for i in own], percent)
            open_ = np.ones(len(own), bool)
            for root in range(len(own)):
                if not open_[root]:
                    continue
                open_[root], edge = False, np.array([root])
                while len(edge):
                    edge = np.flatnonzero(linked[edge].any(0) & open_)
                    open_[edge] = False
                    src += [int(node[own[root]])] * len(edge)
                    dst += node[own[edge]].tolist()
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def near_copies(
    docs: DataFrame, shingle: int = 5, percent: int = 80, rare: int = RARE, single: int = SINGLE_KEYS, block: int = BLOCK
) -> DataFrame:
    """Group documents that are linked by near copies: ``doc_id, n_shingles, component_id, tie``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own included.
    Words are runs without white space; A-Z are lower-cased. Documents without words have an
    empty set and link with nothing, not even with each other. Rows without an id take part and
    get the smallest id they reach, or null; rows that repeat an id are judged one by
    one, and ``tie``, a hash of the text, tells them apart. Other columns aren't read. The result doesn't depend on
    ``rare``, ``single`` and ``block``, only the work does.
    """
    small_batches(docs)
    tie = F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tie, "text")
    described = saved(docs.mapInArrow(_describe(shingle), "doc_id long, tie long, n_shingles long, set long"))
    key = ["set", "n_shingles"]
    sets = described.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("least")).withColumn("node", F.col("set"))

    parts = parts_for(docs, PART_CHARS)
    bodies = docs.select("text").mapInArrow(_bodies(shingle, parts), "bucket int, set long, body binary")
    sent = bodies.groupBy("bucket").applyInArrow(_send(shingle, parts, rare), "part int, bucket int, owners binary, tokens binary, marks binary")
    shared = sent.groupBy("part").applyInArrow(_classify(rare), "bucket int, part int, runs binary, tokens binary")
    dealt = sets.withColumn("bucket", F.pmod("set", F.lit(parts)).cast("int"))
    indexed = dealt.groupBy("bucket").cogroup(shared.groupBy("bucket"))
    indexed = saved(indexed.applyInArrow(_index(percent, single), "node long, n_shingles long, tokens binary, keys array<long>"))

    keys = indexed.select("node", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("src"), F.count("*").alias("n")).where("n > 1")
    clusters = components(keys.join(hubs, "key").select("src", F.col("node").alias("dst")))
    members = indexed.drop("keys").join(clusters.withColumnRenamed("component", "cluster"), "node")
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.ceil(F.count("*") / block).alias("blocks"))
    units = 1 + clusters.count() // UNIT_SETS
    # Small clusters share a task; a large one has a task for each pair of its blocks.
    nth = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: i != F.col("block"))
    pairs = F.transform(others, lambda i: F.concat_ws("-", "cluster", F.least(i, "block"), F.greatest(i, "block")))
    dealt = (
        members.join(sizes, "cluster")
        .withColumn("block", nth)
        .withColumn("unit", F.explode(F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(units)).cast("string"))).otherwise(pairs)))
    )
    found = dealt.select("unit", "cluster", "node", "n_shingles", "tokens").groupBy("unit").applyInArrow(_connect(percent), "src long, dst long")
    grouped = sets.join(components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = described.join(grouped.join(ids, "component").select(*key, "component_id"), key, "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"), "tie")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose 4-word shingles agree by 85 % or more."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, percent=85)
