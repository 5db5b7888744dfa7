"""Token files: documents as frequency-ranked ids in one to four bytes each.

A store is a folder of ``tokens-*.bin`` files and one ``ranks.bin``, which
lists all ids from the most to the least frequent as unsigned 32-bit
numbers.  A file is a row of blocks, each holding

* a header of four unsigned 64-bit numbers: a mark, documents, ids and data bytes;
* the documents' ids (signed 64-bit) and lengths (unsigned 32-bit);
* control bytes, each with the byte lengths (less one, two bits) of four ranks;
* data bytes, the ranks themselves.

All numbers are little-endian.  Control and data bytes lie apart, so a block
is decoded with table lookups over whole arrays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.encoding import WordEncoder, text_groups
from tripscope.sources.workspace import new_run_dir

MARK = 0x314B4E4152544F4B
BLOCK_IDS = 4_000_000
FILE_BYTES = 256_000_000
READERS = 10_000
NO_ID = -(2**63)

#: The four byte lengths that each control byte stands for.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    width = int(size.max(initial=1))
    wide = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    return control.tobytes(), wide[np.arange(width) < size[:, None]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers of :func:`encode_ranks`."""
    size = LENGTHS[control].reshape(-1)[:count]
    begin = np.cumsum(size, dtype=np.int64) - size
    out = data[begin].astype(np.uint32)
    for byte in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > byte)
        out[longer] |= data[begin[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def write_block(doc_ids: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    """One block of a token file."""
    control, data = encode_ranks(ranks)
    header = np.array([MARK, len(doc_ids), len(ranks), len(data)], "<u8")
    return b"".join([header.tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), control, data])


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and ranks of every block of an open token file."""
    while header := stream.read(32):
        mark, documents, count, size = np.frombuffer(header, "<u8").tolist()
        if mark != MARK:
            raise ValueError("not a token file, or a damaged one")
        controls = -(-count // 4)
        rest = stream.read(12 * documents + controls + size)
        if len(rest) != 12 * documents + controls + size:
            raise ValueError("the token file ends within a block")
        at = 12 * documents
        control = np.frombuffer(rest, np.uint8, controls, at)
        data = np.frombuffer(rest, np.uint8, size, at + controls)
        ids = np.frombuffer(rest, "<i8", documents)
        yield ids, np.frombuffer(rest, "<u4", documents, 8 * documents), decode_ranks(control, data, count)


def shared_folder(spark: SparkSession, folder: str) -> str:
    """A folder's full address, by which tasks find it too; a plain path lies in Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _open_folder(address: str):
    """File system and path of a folder by its full address."""
    from pyarrow import fs

    scheme, _, path = address.partition(":")
    # Spark's names of the file systems that go by another name here.
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"file://{path.removeprefix('//')}" if scheme == "file" else f"{scheme}:{path}")


def _encode_blocks(documents: DataFrame, tokenizer: str, drops_spaces: bool, end_id: int) -> DataFrame:
    """Blocks of encoded documents in the order of their rows, numbered by task and place."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, block = TaskContext.get().partitionId(), 0
        encoder, end = WordEncoder(tokenizer, drops_spaces), np.array([end_id], "<u4").tobytes()
        small = encoder.tokenizer.get_vocab_size() <= 0x10000 and end_id <= 0xFFFF

        for batch in batches:
            doc_ids = np.array([NO_ID if i is None else i for i in batch.column(0).to_pylist()], "<i8")
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for part in text_groups(texts, 3 * BLOCK_IDS):
                codes = [code + end for code in encoder.encode(texts[part])]
                ids = np.frombuffer(b"".join(codes), "<u4")
                lengths = np.array([len(code) // 4 for code in codes], "<u4")
                row = [task, block, doc_ids[part].tobytes(), lengths.tobytes(), ids.astype("<u2" if small else "<u4").tobytes(), small]
                yield pa.RecordBatch.from_pylist([dict(zip(("task", "block", "doc_ids", "lengths", "ids", "small"), row))], schema=kinds)
                block += 1

    kinds = pa.schema([("task", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary()), ("small", pa.bool_())])
    return documents.mapInArrow(encode, "task int, block int, doc_ids binary, lengths binary, ids binary, small boolean")


def _unpacked(ids: bytes, small: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if small else "<u4")


def _ranked_ids(blocks: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first (ties: smaller id first); at most one vocabulary."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            for ids, small in zip(frame["ids"], frame["small"]):
                counts = np.bincount(_unpacked(ids, small), minlength=len(total))
                counts[: len(total)] += total
                total = counts
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = blocks.select("ids", "small").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_token_files(
    spark: SparkSession,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    folder: str,
    tokenizer: str,
    end_id: int,
    drops_spaces: bool = False,
) -> DataFrame:
    """Encode whole texts and write them as token files in ascending order of their ids.

    ``folder`` must be new and shared by all tasks; ``drops_spaces`` tells
    that the tokenizer discards white space.  Returns the manifest: ``file,
    documents, ids, start`` (ids in all files before it), in file order.

    A NULL or empty text is a document of the end id alone.  Documents
    without an id come first; repeated ids stay documents of their own.  An
    empty table gives an empty manifest.

    A file is written under another name and renamed when complete, so
    repeated and lost tasks leave no partial file under a final name.
    """
    folder = shared_folder(spark, folder)
    source = documents.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text")
    )
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    work = new_run_dir(spark, "token-files")
    _encode_blocks(ordered, tokenizer, drops_spaces, end_id).write.option("compression", "zstd").parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    by_rank = _ranked_ids(blocks)
    target, path = _open_folder(folder)
    target.create_dir(path, recursive=True)
    with target.open_output_stream(f"{path}/ranks.bin") as out:
        out.write(by_rank.astype("<u4").tobytes())

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, path = _open_folder(folder)
        rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
        rank[by_rank] = np.arange(len(by_rank))
        out, now = None, {}

        def finish() -> pd.DataFrame:
            out.close()
            target.move(f"{path}/{now['draft']}", f"{path}/{now['file']}")
            return pd.DataFrame([{k: now[k] for k in ("task", "block", "file", "documents", "ids")}])

        for frame in frames:
            for row in frame.itertuples():
                if out and (row.task != now["task"] or now["bytes"] >= FILE_BYTES):
                    yield finish()
                    out = None
                if not out:
                    name = f"tokens-{row.task:06d}-{row.block:06d}.bin"
                    now = {"task": row.task, "block": row.block, "file": name, "draft": f"draft-{uuid.uuid4().hex}", "documents": 0, "ids": 0, "bytes": 0}
                    out = target.open_output_stream(f"{path}/{now['draft']}")
                ids = _unpacked(row.ids, row.small)
                doc_ids = np.frombuffer(row.doc_ids, "<i8")
                out.write(block := write_block(doc_ids, np.frombuffer(row.lengths, "<u4"), rank[ids]))
                now["documents"] += len(doc_ids)
                now["ids"] += len(ids)
                now["bytes"] += len(block)
        if out:
            yield finish()

    blocks.mapInPandas(write, "task int, block int, file string, documents long, ids long").write.parquet(f"{work}/manifest")
    before = Window.orderBy("task", "block").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{work}/manifest")
    return manifest.select("file", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(folder: str, manifest: DataFrame) -> DataFrame:
    """The documents of a token store: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned
    32-bit little-endian.  Each file is read by a task of its own, up to
    ``READERS`` at once.
    """
    folder = shared_folder(manifest.sparkSession, folder)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, path = _open_folder(folder)
        with target.open_input_stream(f"{path}/ranks.bin") as stream:
            by_rank = np.frombuffer(stream.read(), "<u4")
        for frame in frames:
            for name, start in zip(frame["file"], frame["start"]):
                with target.open_input_stream(f"{path}/{name}") as stream:
                    for doc_ids, lengths, ranks in read_blocks(stream):
                        ids = by_rank[ranks].tobytes()
                        ends = np.cumsum(lengths, dtype=np.int64)
                        begins = ends - lengths
                        yield pd.DataFrame(
                            {
                                "doc_id": pd.array([None if i == NO_ID else i for i in doc_ids.tolist()], "Int64"),
                                "start": start + begins,
                                "ids": [ids[4 * b : 4 * e] for b, e in zip(begins, ends)],
                            }
                        )
                        start += int(ends[-1])

    # Left alone, Spark would give the few short rows of the manifest to one task.
    tasks = max(1, min(manifest.count(), READERS))
    return manifest.select("file", "start").repartition(tasks).mapInPandas(read, "doc_id long, start long, ids binary")
