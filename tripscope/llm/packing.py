"""Best-fit packing of tokenized documents into sequences of bounded length.

Every task packs its own documents; the sequences it leaves underfull are
packed again as items, in rounds that merge more and more tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.encoding import size_groups, word_encoder
from tripscope.llm.memory import frees_memory
from tripscope.sources.workspace import new_run_dir

#: Bytes of ids that a task packs together (a group); bounds its memory.
GROUP_BYTES = 64_000_000
#: Groups whose underfull sequences meet in one round.
MERGED = 16
#: Up to this number, the moves of sequences are broadcast, so that the pieces with all their ids stay in place.
BROADCAST_MOVES = 2_000_000
#: A sequence number holds its task, its group in the task and its place in the group.
TASK_BITS, GROUP_BITS = 40, 24

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, largest first, into the fullest bin that has room.

    Returns each item's bin (numbered from 0) and its offset in the bin.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, place = capacity, opened
            opened += 1
        bins[item], offsets[item] = place, capacity - room
        if left := room - size:
            by_room[left].append(place)
            rooms |= 1 << left
    return bins, offsets


def cut_documents(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``capacity`` ids: document, piece number, start and length.

    Only longer documents are cut; all pieces but the first are full.
    """
    pieces = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * capacity
    start = np.where(number == 0, 0, first[document] + (number - 1) * capacity)
    return document, number, start, np.where(number == 0, first[document], capacity)


def pack_partitions(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """First round: tokenize, cut and pack the documents of each task.

    Sequence numbers are unique over all tasks.
    """

    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, group = TaskContext.get().partitionId(), 0
        encoder, end = word_encoder(tokenizer, drops_spaces=False), np.array([end_id], "<u4").tobytes()
        held: list[tuple[list, list[bytes]]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(code) // 4 for _, codes in held for code in codes])
            document, number, start, length = cut_documents(sizes, capacity)
            bins, offsets = best_fit(length, capacity)
            sequence = (task << TASK_BITS) + (group << GROUP_BITS) + bins
            at = 0
            for ids, codes in held:
                to = at + int((-(-np.array([len(c) // 4 for c in codes]) // capacity)).sum())
                own, base = slice(at, to), int(document[at])
                views = [codes[d - base][4 * s : 4 * (s + n)] for d, s, n in zip(document[own], start[own], length[own])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[d - base] for d in document[own]], pa.int64()),
                        pa.array(number[own], pa.int32()),
                        pa.array(start[own], pa.int64()),
                        pa.array(length[own], pa.int64()),
                        pa.array(views, pa.binary()),
                        pa.array(sequence[own], pa.int64()),
                        pa.array(offsets[own], pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
                )
                at = to

        waiting = 0
        for batch in batches:
            for part in size_groups(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                codes = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                held.append((rows.column(0).to_pylist(), [code + end for code in codes]))
                waiting += sum(map(len, held[-1][1]))
                if waiting >= GROUP_BYTES:
                    yield from packed()
                    held, waiting, group = [], 0, group + 1
        if held:
            yield from packed()

    return documents.mapInArrow(pack, PIECES)


def _merge_round(spark: SparkSession, bins: DataFrame, parents: int, capacity: int, path: str) -> DataFrame:
    """Best-fit the underfull sequences of merged groups; returns each with its host and place there.

    Of one size a group passes on ``MERGED`` sequences at most.  That loses
    no fit: packing leaves a group no two sequences that fit together, so at
    most one is half empty, and in a round only ``MERGED`` of these look for
    a host.
    """

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "sequence_id"], ascending=[False, True]).reset_index(drop=True)
        place, offset = best_fit(frame["size"].to_numpy(), capacity)
        host = frame["sequence_id"].to_numpy()[np.unique(place, return_index=True)[1]][place]
        total = np.bincount(place, frame["size"])[place].astype(np.int64)
        return frame[["parent", "sequence_id"]].assign(host=host, base=offset, size=total)

    alike = Window.partitionBy("group", "size").orderBy("sequence_id")
    passed = bins.withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= MERGED)
    parent = F.pmod(F.xxhash64("group"), F.lit(parents)).alias("parent")
    passed.select(parent, "sequence_id", "size").groupBy("parent").applyInPandas(
        pack, "parent long, sequence_id long, host long, base long, size long"
    ).write.parquet(path)
    return spark.read.parquet(path)


def merge_underfull(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Later rounds: move underfull sequences into others until all groups have met.

    ``pieces`` must be a stored table, as it is read more than once.
    """
    folder = new_run_dir(spark, "packing")
    group = F.shiftright("sequence_id", GROUP_BITS).alias("group")
    bins = pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).select("sequence_id", "size", group)
    groups = pieces.select(group).distinct().count()
    bins = bins.filter(F.col("size") < capacity)
    moves = None
    while groups > 1:
        groups = -(-groups // MERGED)
        packed = _merge_round(spark, bins, groups, capacity, f"{folder}/{groups}")
        moved = packed.filter("host != sequence_id").select("sequence_id", "host", "base")
        if moves is None:
            moves = moved
        else:
            again = moved.select(F.col("sequence_id").alias("host"), F.col("host").alias("next"), F.col("base").alias("more"))
            carried = moves.join(again, "host", "left").select(
                "sequence_id", F.coalesce("next", "host").alias("host"), (F.col("base") + F.coalesce("more", F.lit(0))).alias("base")
            )
            moves = carried.union(moved)
        bins = packed.filter("host = sequence_id").select("sequence_id", "size", F.col("parent").alias("group")).filter(F.col("size") < capacity)
    if moves is None:
        return pieces
    # Stored and counted first: of a chain of joins Spark expects far more rows, and would shuffle the pieces.
    moves.write.parquet(f"{folder}/moves")
    moves = spark.read.schema(moves.schema).parquet(f"{folder}/moves")
    if moves.count() <= BROADCAST_MOVES:
        moves = F.broadcast(moves)
    placed = pieces.join(moves, "sequence_id", "left")
    return placed.select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")],
        F.coalesce("host", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
    )


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    digest_only: bool = False,
) -> DataFrame:
    """Documents as token ids in as few sequences of at most ``capacity`` ids as best-fit finds.

    ``tokenizer`` is the path of a byte-level tokenizer file; ``end_id``
    closes each document.  Returns per piece ``doc_id, piece, start, length,
    ids, sequence_id, offset``: ``ids`` are unsigned 32-bit little-endian,
    ``start`` is the piece's place in its document and ``offset`` in its
    sequence, whose pieces follow one another without gaps.  Only documents
    longer than a sequence are cut, and all their pieces but the first are
    full.  ``digest_only`` returns ``ids_crc32`` instead of ``ids`` and so
    stores less.

    A NULL or empty text is a document of the end id alone; rows with a NULL
    or repeated id are documents of their own; an empty table gives an empty
    result.
    """
    source = documents.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text")
    )
    pieces = pack_partitions(source, tokenizer, end_id, capacity)
    if digest_only:
        pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
    pieces.write.parquet(path := f"{new_run_dir(spark, 'packing')}/pieces")
    return merge_underfull(spark, spark.read.parquet(path), capacity)
