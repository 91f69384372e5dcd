"""Token ids in binary files from which single documents can be read.

A data file holds one zstandard frame for each document, all compressed with a
dictionary that was trained on serialised ids.  An index table gives each
document's file, place and size, and the hash of the dictionary it needs.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import WorkFolder
from tillflow.llm.tokens import word_tokenizer

SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 112_640
INDEX = "part int, file string, dictionary string, doc_id long, first long, n_tokens long, position long, size long"
IDS = "part int, doc_id long, first long, n_tokens long, ids binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = 0, documents: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary from the ids of about ``documents`` documents, picked by a hash of their id."""
    end = end_id.to_bytes(4, "little")
    share = min(1.0, 1.5 * documents / max(1, docs.count()))
    picked = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(x + end,) for x in word_tokenizer(tokenizer).encode(batch["text"].to_pylist())], "ids binary")

    samples = [bytes(r[0]) for r in picked.limit(documents).mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their ids serve as they are
        return b"".join(samples)[:DICTIONARY_BYTES]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=4)
def _dictionary(folder: str, digest: str) -> zstandard.ZstdCompressionDict:
    """The dictionary with this hash, read once by each worker process."""
    files, path = _open(folder)
    with files.open_input_stream(f"{path}/{digest}.dictionary") as f:
        content = f.read()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"dictionary {digest} in {folder} is damaged")
    return zstandard.ZstdCompressionDict(content)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, level: int = 3) -> DataFrame:
    """Write all documents' ids below ``folder`` in ascending ``doc_id`` order and return the index.

    The end id follows each document; a null or empty text has it alone.  Null ids come
    first and repeated ids stand side by side.  Other columns are left out.  A task that is
    run again writes another file, and the index names only files of tasks that succeeded.
    """
    content, end = train_dictionary(docs, tokenizer, end_id), end_id.to_bytes(4, "little")
    digest = hashlib.sha256(content).hexdigest()
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{digest}.dictionary") as f:
        f.write(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        part, name, position, first = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids", 0, 0
        encoder = word_tokenizer(tokenizer)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(folder, digest))
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for at in range(0, len(batch), 200):
                    rows, some = [], batch.slice(at, 200)
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                        out.write(frame := compressor.compress(ids + end))
                        rows.append((part, name, digest, doc_id, first, len(ids) // 4 + 1, position, len(frame)))
                        first, position = first + len(ids) // 4 + 1, position + len(frame)
                    yield _batch(rows, INDEX)

    index = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``wanted`` may hold the ``doc_id`` of those to read; only their frames are fetched.
    """
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("base"))
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for x in batch.slice(at, 200).to_pylist():
                    if x["file"] != name:
                        name, source = x["file"], files.open_input_file(f"{path}/{x['file']}")
                        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(folder, x["dictionary"])).decompress
                    ids = unpack(source.read_at(x["size"], x["position"]))
                    rows.append((x["part"], x["doc_id"], x["first"], x["n_tokens"], ids))
                yield _batch(rows, IDS)

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    found = index.repartitionByRange(int(parts), "part", "position").sortWithinPartitions("part", "position").mapInArrow(read, IDS)
    return found.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and return what is read back, with checksums in place of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = WorkFolder(spark, "token_files").path
    write_token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
