"""A two-level index of web archive captures, modelled on ZipNum CDX files.

Each index line holds a URL key and a capture's JSON. Lines are sorted into *shards* and compressed
in *blocks* of a few thousand. Each shard has a sparse *block index* in a sidecar file, with the
first and last key and the byte range of every block. A lookup binary-searches the block index,
reads only the blocks that may contain the key, and binary-searches those.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultcast.llm.arrays import Batches, rows_to_batches
from faultcast.llm.files import StorageDirectory, GzipMemberReader, GzipMemberWriter
from faultcast.llm.frames import broadcast
from faultcast.llm.warc import target_uri
from faultcast.sources.workspace import Location

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, payload_bytes long, record {_LOCATION_TYPE}, response {_LOCATION_TYPE}"
_SHARD_SCHEMA = pa.schema(
    {"first": pa.binary(), "last": pa.binary(), "shard": pa.string()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_LINE_SCHEMA = pa.schema({"capture": pa.binary()})
# Skips the scheme and user info, which are not part of the key. Captures host, port, path, query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:[0-9]*)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?$"


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key that groups pages by domain: ``com,example,blog)/path?a=1&b=2``.

    The URL is lower-cased and stripped of its scheme, user info, leading www, default port and
    fragment. Query parameters are sorted, and whitespace and control characters become ``%20``.
    """
    clean_url = F.regexp_replace(
        F.lower(target_uri(url)), r"[\x00-\x20\x85\u2028\u2029]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(clean_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(
        F.sort_array(F.split(F.substr(query, F.lit(2)), "&")), "&"
    )
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(sorted_query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def build_index(
    captures_df: DataFrame, base_dir: Location, *, lines_per_block: int = 3000
) -> None:
    """Index the captures from ``write_archives`` in ``base_dir/index`` and ``base_dir/shards``.

    Writes at most one shard per shuffle partition. Captures with the same key may span blocks and
    shards, so a frequently captured URL does not cause skew. Empty input produces no shards.
    """
    (base_dir / "index").make_folder()
    index_dir = StorageDirectory((base_dir / "index").uri())

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        blocks = iter(lambda: list(islice(lines, lines_per_block)), [])
        for first_block in blocks:
            with GzipMemberWriter(index_dir, ".cdxj.gz") as writer:
                block_index = [
                    (
                        _extract_key(block[0]),
                        _extract_key(block[-1]),
                        *writer.append(b"\n".join([*block, b""])),
                    )
                    for block in chain([first_block], blocks)
                ]
            index_dir.write(
                f"{writer.name}.idx",
                b"".join(b"%s %s %d %d\n" % entry for entry in block_index),
            )
            yield from rows_to_batches(
                [(block_index[0][0], block_index[-1][1], writer.name)], _SHARD_SCHEMA
            )

    (
        captures_df.withColumn("key", url_key(F.col("url")))
        .repartitionByRange("key", "record")
        .sortWithinPartitions("key", "record")
        .select(
            F.concat_ws(" ", "key", F.to_json(F.struct(*captures_df.columns))).alias(
                "line"
            )
        )
        .select(F.col("line").cast("binary"))
        .mapInArrow(write_shard, from_arrow_schema(_SHARD_SCHEMA))
        .write.parquet((base_dir / "shards").path)
    )


def look_up_captures(urls_df: DataFrame, base_dir: Location) -> DataFrame:
    """Return all captures whose key matches a ``url`` in ``urls_df``, for ``read_records``.

    Each capture is returned once. A null URL matches pages without a URL, an unknown URL matches
    nothing, and other columns are ignored. Each block is read once, by a single task, regardless
    of how many keys it contains.
    """
    spark = urls_df.sparkSession
    index_dir = StorageDirectory((base_dir / "index").uri())
    shard_rows = spark.read.parquet((base_dir / "shards").path).collect()
    shards_bc = broadcast(
        spark,
        sorted(
            (bytes(first_key), bytes(last_key), name)
            for first_key, last_key, name in shard_rows
        ),
    )

    def locate_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def read_block_index(shard: str) -> list[list[bytes]]:
            return [
                entry.split(b" ")
                for entry in index_dir.read(f"{shard}.idx").splitlines()
            ]

        blocks = (
            (key, shard, int(offset), int(length))
            for batch in batches
            for key in batch["key"].to_pylist()
            for _, _, shard in _find_covering_entries(shards_bc.value, key)
            for _, _, offset, length in _find_covering_entries(
                read_block_index(shard), key
            )
        )
        return rows_to_batches(blocks, _BLOCK_SCHEMA)

    def search_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        with closing(GzipMemberReader(index_dir)) as reader:
            read_block_lines = lru_cache(maxsize=1)(
                lambda *block: reader.read(*block).splitlines()
            )
            matches = (
                (line[len(key) + 1 :],)
                for batch in batches
                for key, *block in zip(*batch.to_pydict().values())
                for line in _find_lines_by_key(read_block_lines(*block), key)
            )
            yield from rows_to_batches(matches, _LINE_SCHEMA)

    return (
        urls_df.select(url_key(F.col("url")).alias("key"))
        .distinct()
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select(F.col("key").cast("binary"))
        .mapInArrow(locate_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .repartition("shard", "offset")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(search_blocks, from_arrow_schema(_LINE_SCHEMA))
        .select(
            F.from_json(F.col("capture").cast("string"), _CAPTURE_SCHEMA).alias(
                "capture"
            )
        )
        .select("capture.*")
    )


def _extract_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]


def _find_covering_entries(
    entries: Sequence[Sequence], key: bytes
) -> Sequence[Sequence]:
    """Search sorted ``(first_key, last_key, ...)`` entries for ranges that contain ``key``."""
    start = bisect_left(entries, key, key=itemgetter(1))
    return entries[start : bisect_right(entries, key, start, key=itemgetter(0))]


def _find_lines_by_key(lines: Sequence[bytes], key: bytes) -> Sequence[bytes]:
    """Return a block's lines for ``key``. The space delimiter sorts before any key character."""
    start = bisect_left(lines, key + b" ")
    return lines[start : bisect_left(lines, key + b"!", start)]
