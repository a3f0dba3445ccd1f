"""Exact substring de-duplication on bytes, with suffix arrays.

Documents are dealt into shards. Where parts of a shard may repeat each other, a suffix array
of those parts, sorted by induction, and its common prefixes give the strings that do. Shards
are compared by hashes of what they may share. Each window is tied to one anchor, the
half-length run in it with the smallest hash, which equal windows have in common. An anchor
whose surroundings are the same wherever it stands is settled as a whole. The others' different
surroundings meet in one task for each share of the anchors, where their windows are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.buckets import bucket_count, deal
from blotter.llm.hashing import BYTE_VALUES, fixed_runs, members, mix, prefix_sums, run_hashes, slices, sliding, text_bytes
from blotter.llm.suffixes import common_prefixes, suffix_array

WINDOW_BYTES = 100
SLICE_BYTES = 1 << 20
# An anchor with more different surroundings than this, such as a phrase that a third of all
# documents hold, would crowd a task: its windows are dealt one by one.
CROWD = 10_000
PLACE = np.uint64((1 << 32) - 1)  # a text is shorter than 4 GB
LAST_ID = np.iinfo(np.int64).max
Key = tuple[pa.Scalar, ...]


class _Shard:
    """The texts of a shard in order of doc_id (null last), one after the other."""

    def __init__(self, table: pa.Table, length: int):
        ids = table["doc_id"].combine_chunks().fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.length = ids[self.order], length
        self.data, self.offsets = text_bytes(table["text"].take(pa.array(self.order)))

    def anchors(self):
        """By slices: the starts of the windows, and the hash and place of each one's anchor."""
        half = (self.length + 1) // 2
        for row, end in slices(self.offsets, SLICE_BYTES):
            low, high = self.offsets[row], self.offsets[end]
            hashes = fixed_runs(BYTE_VALUES[self.data[low:high]], half)
            # Smallest upper half of a hash, and the first place that has it, as one number.
            least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
            place = (sliding(least, self.length - half + 1) & PLACE).astype(np.int64)
            ends = np.repeat(self.offsets[row + 1 : end + 1], np.diff(self.offsets[row : end + 1])) - low
            starts = np.flatnonzero(np.arange(len(ends)) + self.length <= ends)
            place = place[starts]
            yield starts + low, hashes[place], place + low

    def spans(self):
        """By slices: first window, last window and hash of every anchor's occurrence."""
        for starts, least, place in self.anchors():
            new = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(starts) else np.zeros(0, int)
            last = np.append(new[1:], len(starts)) - 1
            yield starts[new], starts[last[: len(new)]], least[new], place[new]

    def surroundings(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, last window, anchor and hash of each different surrounding of these anchors."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        for low, high, anchor, place in self.spans() if len(wanted) else ():
            alive = members(anchor, wanted)
            low, high, anchor, place = low[alive], high[alive], anchor[alive], place[alive]
            if len(low):
                base = low[0]
                sums = prefix_sums(BYTE_VALUES[self.data[base : high.max() + self.length]])
                span = run_hashes(sums, low - base, high + self.length - base)
                out.append((low, high, anchor, mix(span + (high - low).astype(np.uint64) * np.uint64(1 << 32) + (place - low).astype(np.uint64))))
        low, high, anchor, span = map(np.concatenate, zip(*out, strict=True))
        order = np.lexsort((low, span, anchor))
        low, high, anchor, span = low[order], high[order], anchor[order], span[order]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (span[1:] != span[:-1]))[: len(low)]
        return low[new], high[new], anchor[new], span[new]

    def places(self, starts: np.ndarray) -> dict[str, np.ndarray]:
        row = np.searchsorted(self.offsets, starts, "right") - 1
        return {"doc_id": self.ids[row], "start": starts - self.offsets[row]}

    def later(self, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether windows start later than others, by doc_id and place in the document."""
        a, b = self.places(starts), self.places(first)
        return (a["doc_id"] > b["doc_id"]) | ((a["doc_id"] == b["doc_id"]) & (a["start"] > b["start"]))

    def own_repeats(self) -> np.ndarray:
        """Starts of the windows that also start earlier in this shard."""
        low, high, anchor, _ = map(np.concatenate, zip(*self.spans(), strict=True))
        _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
        low, high = low[count[group] > 1], high[count[group] > 1] + self.length
        if not len(low):
            return low
        # Parts that touch or overlap are taken as one.
        new = np.append(True, low[1:] > np.maximum.accumulate(high)[:-1])
        low, high = low[new], np.maximum.reduceat(high, np.flatnonzero(new))
        sizes = high - low
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        data = self.data[at]
        suffixes = suffix_array(data)
        shared = common_prefixes(data, suffixes, self.length)[suffixes] >= self.length
        group = np.cumsum(~shared)
        row = np.searchsorted(self.offsets, at[suffixes], "right")
        inside = (at[suffixes] + self.length <= self.offsets[row]) & (suffixes + self.length <= len(data))
        # A window that leaves its part doesn't count: its bytes here aren't those of the text.
        inside &= at[np.minimum(suffixes + self.length - 1, len(data) - 1)] == at[suffixes] + self.length - 1
        starts, group = at[suffixes][inside], group[inside]
        order = np.lexsort((starts, group))
        starts, group = starts[order], group[order]
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
        first = np.repeat(starts[head], np.diff(np.append(head, len(group))))
        return starts[self.later(starts, first)]


def _rows(key: Key, hashes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    bucket = np.full(len(hashes), key[0].as_py(), np.int32)
    return pa.table({"bucket": bucket, "hash": hashes.view(np.int64), **columns})


def _joined(parts: list[np.ndarray], kind=np.uint64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _wanted(table: pa.Table, kind: str) -> np.ndarray:
    rows = table.filter(pa.compute.equal(table["kind"], kind))
    return np.sort(rows["hash"].to_numpy().view(np.uint64))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = CROWD) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts earlier.

    Earlier means a smaller doc_id, or an earlier byte of the same document. Strings never
    cross documents, may overlap, and are judged on the input. Returns one row for each input
    row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining
    bytes, which may cut a letter in two.

    A null text counts as an empty one. Documents without an id count as the last ones. Rows
    that repeat an id are judged by id and position alone, so exact repeats of a row don't
    remove each other. Other columns are ignored.
    """

    def anchors(key: Key, table: pa.Table) -> pa.Table:
        return _rows(key, np.unique(_joined([np.unique(x[1]) for x in _Shard(table, window).anchors()])))

    def surroundings(key: Key, table: pa.Table, shared: pa.Table) -> pa.Table:
        shard = _Shard(table, window)
        low, _, anchor, span = shard.surroundings(np.sort(shared["hash"].to_numpy().view(np.uint64)))
        return _rows(key, anchor, span=span.view(np.int64), **shard.places(low))

    def regions(key: Key, table: pa.Table, open_: pa.Table) -> pa.Table:
        """The bytes of every different surrounding; of crowded anchors, those of every window."""
        shard, crowded = _Shard(table, window), _wanted(open_, "crowded")
        low, high, anchor, _ = shard.surroundings(np.sort(open_["hash"].to_numpy().view(np.uint64)))
        split = members(anchor, crowded)
        if split.any():
            sizes = (high - low + 1)[split]
            single = np.repeat(low[split] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            hashes = _joined([
                run_hashes(prefix_sums(BYTE_VALUES[shard.data[a : b + window]]), slice(0, b - a + 1), slice(window, b - a + 1 + window))
                for a, b in zip(low[split].tolist(), high[split].tolist(), strict=True)
            ])
            hashes, first = np.unique(hashes, return_index=True)
            low, high = (np.concatenate([x[~split], single[first]]) for x in (low, high))
            anchor = np.concatenate([anchor[~split], hashes])
        data = shard.data.tobytes()
        parts = pa.array([data[a : b + window] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
        return _rows(key, anchor, **shard.places(low)).append_column("bytes", parts)

    def later_windows(key: Key, table: pa.Table) -> pa.Table:
        """(bucket, hash) of the windows that start earlier in another bucket than in this one."""
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        sizes = pa.compute.binary_length(table["bytes"]).to_numpy().astype(np.int64)
        n = sizes - window + 1
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hashes = fixed_runs(BYTE_VALUES[data], window)[np.repeat(np.cumsum(sizes) - sizes, n) + within]
        bucket, doc_id, start = (np.repeat(table[c].to_numpy(), n) for c in ("bucket", "doc_id", "start"))
        start = start + within
        order = np.lexsort((start, doc_id, hashes))
        hashes, bucket, doc_id, start = hashes[order], bucket[order], doc_id[order], start[order]
        head = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        first = np.repeat(head, np.diff(np.append(head, len(hashes))))
        # The first place of each bucket comes first, as the order is kept.
        order = np.lexsort((first, bucket))
        new = np.append(True, (bucket[order][1:] != bucket[order][:-1]) | (first[order][1:] != first[order][:-1]))
        at = order[new]
        at = at[(doc_id[at] != doc_id[first[at]]) | (start[at] != start[first[at]])]
        return pa.table({"bucket": bucket[at], "hash": hashes[at].view(np.int64)})

    def cut(key: Key, table: pa.Table, lost: pa.Table) -> pa.Table:
        shard = _Shard(table, window)
        anchors, windows = _wanted(lost, "anchor"), _wanted(lost, "window")
        gone = np.zeros(len(shard.data) + 1, np.int32)
        for starts, least, _ in shard.anchors() if len(anchors) or len(windows) else ():
            if len(starts):
                base = starts[0]
                sums = prefix_sums(BYTE_VALUES[shard.data[base : starts[-1] + window]])
                hit = members(least, anchors) | members(run_hashes(sums, starts - base, starts - base + window), windows)
                gone[starts[hit]] = 1
        gone[shard.own_repeats()] = 1
        starts = np.flatnonzero(gone)
        gone[:] = 0
        gone[starts] += 1
        np.subtract.at(gone, starts + window, 1)
        removed = np.cumsum(gone[:-1]) > 0
        edges = removed & ~np.append(False, removed[:-1])[: len(removed)]
        inner = shard.offsets[:-1][shard.offsets[:-1] < len(removed)]
        edges[inner] = removed[inner]  # a run ends with its document
        totals = [np.diff(np.append(0, np.cumsum(x))[shard.offsets]) for x in (removed, edges)]
        kept = np.append(0, np.cumsum(~removed))[shard.offsets]
        rest = shard.data[~removed].tobytes()
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(shard.order)),
            "n_bytes": np.diff(shard.offsets),
            "n_removed": totals[0].astype(np.int64),
            "n_spans": totals[1].astype(np.int64),
            "kept": pa.array([rest[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary()),
        })

    buckets = bucket_count(docs)
    dealt = deal(docs, buckets=buckets)
    shards, everywhere, place = dealt.groupBy("bucket"), Window.partitionBy("hash"), F.struct("doc_id", "start")
    # A group has one row for each shard and surrounding, whatever the number of copies in it.
    shared = shards.applyInArrow(anchors, "bucket int, hash long")
    shared = shared.withColumn("n", F.count("*").over(everywhere)).where("n > 1").select("bucket", "hash")
    around = shards.cogroup(shared.groupBy("bucket")).applyInArrow(
        surroundings, "bucket int, hash long, span long, doc_id long, start long"
    )
    around = around.withColumns({
        "mixed": F.min("span").over(everywhere) != F.max("span").over(everywhere), "first": F.min(place).over(everywhere),
        "n": F.count("*").over(everywhere),
    })
    kind = F.when(F.col("mixed") & (F.col("n") > crowd), "crowded").when(F.col("mixed"), "mixed").when(place > F.col("first"), "anchor")
    settled = around.select("bucket", "hash", kind.alias("kind")).where("kind is not null").distinct()
    open_ = shards.cogroup(settled.where("kind != 'anchor'").groupBy("bucket")).applyInArrow(
        regions, "bucket int, hash long, doc_id long, start long, bytes binary"
    )
    single = open_.groupBy(F.pmod(F.xxhash64("hash"), F.lit(buckets))).applyInArrow(later_windows, "bucket int, hash long")
    lost = settled.where("kind = 'anchor'").union(single.select("bucket", "hash", F.lit("window")))
    return shards.cogroup(lost.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the bytes removed as repeats of 100 bytes, and a digest of what is kept."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
