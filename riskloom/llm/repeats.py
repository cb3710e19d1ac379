"""Find hashes that occur more than once in a corpus, without moving each one as a row.

Most hashes of word or sentence runs occur once.  Each task packs what it has
by range of hash, one row for each range, so that a task of the next stage sees
all hashes of its range and returns only the repeated ones with their entries.

A hash that one batch holds often is known to be repeated already.  Its entries
pass in rows of their own, dealt by batch, and its range learns of it from one
mark.  So a hash that a large share of all texts has costs its range a few
entries for each batch of texts, not one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.llm import words as W

_PACKED = "part long, batch long, hashes binary, docs binary, details binary"
OFTEN = 16  #: entries of a hash in one batch beyond which they pass on their own
_LISTED = 64  #: entries of a hash in its range up to which they are compared with each other
ENTRIES = T.StructType([T.StructField(c, T.LongType()) for c in ("hash", "doc_id", "detail")])


def _partnered(hashes: np.ndarray, details: np.ndarray, fits) -> np.ndarray:
    """Which entries, sorted by hash, have another one that they fit."""
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    count = np.diff(np.append(starts, len(hashes)))
    kept = np.repeat(count > 1, count)
    if fits:
        marked = np.add.reduceat(details < 0, starts) > 0 if len(starts) else count > 0
        compared = np.repeat(~marked & (count <= _LISTED), count)
        kept &= ~compared
        left = np.flatnonzero(compared)
        for k in range(1, _LISTED):
            left = left[left + k < len(hashes)]
            left = left[hashes[left] == hashes[left + k]]
            if not len(left):
                break
            fit = left[fits(details[left], details[left + k])]
            kept[fit] = kept[fit + k] = True
    return kept & (details >= 0)


def repeated_entries(
    docs: DataFrame,
    entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
    parts: int,
    fits: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """(hash, doc_id, detail) of all entries whose hash occurs twice or more.

    `fits` may say from two details whether their entries matter to each other.
    An entry that fits no other one of its hash can then be left out.
    `entries` gives hashes (unsigned), doc_ids and details of a batch of texts.
    `parts` is the number of hash ranges.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [entries(piece) for piece in W.pieces(batch)]
            if not found:
                continue
            hashes, ids, details = (np.concatenate(x) for x in zip(*found))
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            hashes, ids, details = hashes[order], ids[order], details[order]
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            count = np.diff(np.append(starts, len(hashes)))
            often = np.repeat(count > OFTEN, count)
            number = int(W.mix(hashes[:1] ^ W.mix(ids[:1].astype(np.uint64)))[0] >> np.uint64(2))
            rows = []
            # Entries of hashes known to be repeated, in rows of a bounded size.
            known = np.flatnonzero(often)
            for k in range(0, len(known), 1 << 17):
                own = known[k : k + (1 << 17)]
                rows.append((-1 - (number + k) % (1 << 40), number, hashes[own], ids[own], details[own]))
            # For each range its other entries, and one mark (detail -1) for each known hash.
            often[starts] = False
            own = ~often
            details = details.copy()
            details[starts[count > OFTEN]] = -1
            h, i, d = hashes[own], ids[own], details[own]
            width = (1 << 64) // parts + 1
            cuts = np.searchsorted(h, np.array([k * width for k in range(1, parts)], np.uint64))
            for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(h)])):
                if b > a:
                    rows.append((k, number, h[a:b], i[a:b], d[a:b]))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())]
                + [pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[2:]],
                names=["part", "batch", "hashes", "docs", "details"],
            )

    def unpack(key: tuple, table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("docs", np.int64), ("details", np.int64))]
        if key[0].as_py() >= 0:
            order = np.argsort(columns[0], kind="stable")
            columns = [c[order] for c in columns]
            columns = [c[_partnered(columns[0], columns[2], fits)] for c in columns]
        return pa.table([columns[0].view(np.int64), *columns[1:]], names=ENTRIES.names)

    return docs.mapInArrow(pack, _PACKED).groupBy("part").applyInArrow(unpack, ENTRIES)
