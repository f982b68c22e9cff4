"""MD5 checksums of files too large to fit in memory, read through Spark so the session's storage settings apply.

Tasks read a file's splits in parallel and pack their lines into blocks. Only the digest itself, which cannot be
parallelized, processes a file's blocks sequentially.
"""

import codecs
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_parallelism

LINES_PER_BLOCK = 4096

_UPLOAD_KEY = ["folder", "file_name"]


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Return ``folder``, ``file_name``, ``size_bytes`` and ``md5`` for each uploaded file.

    ``lines`` must be a text scan with LF as the line separator, containing each line's ``value``, its upload key,
    its ``part`` and ``split``, and ``part_bytes``, the size of the part.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for upload_key, blocks in groupby(
            rows, lambda row: [row[name] for name in _UPLOAD_KEY]
        ):
            # The scan strips any byte order mark (BOM) and trailing newline. Infer both from the size difference.
            md5_without_bom = hashlib.md5()
            md5_with_bom = hashlib.md5(codecs.BOM_UTF8)
            part_sizes = {}
            bytes_read = 0
            for block in blocks:
                content = b"\n" * bool(part_sizes) + block["content"]
                md5_without_bom.update(content)
                md5_with_bom.update(content)
                part_sizes[block["part"]], bytes_read = block[
                    "part_bytes"
                ], bytes_read + len(content)
            has_bom, trailing_newlines = divmod(
                sum(part_sizes.values()) - bytes_read, len(codecs.BOM_UTF8)
            )
            md5 = md5_with_bom if has_bom else md5_without_bom
            md5.update(b"\n" * trailing_newlines)
            file_metadata = {
                "size_bytes": sum(part_sizes.values()),
                "md5": md5.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_UPLOAD_KEY, upload_key)) | file_metadata]
            )

    lines_with_id = lines.withColumn("line_id", F.monotonically_increasing_id())
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "value")))["value"]
    block_key = [*_UPLOAD_KEY, "part", "split", "block"]
    packed_blocks = (
        lines_with_id.withColumn("block", F.expr(f"line_id DIV {LINES_PER_BLOCK}"))
        .groupBy(*block_key, "part_bytes")
        .agg(F.array_join(sorted_lines, "\n").cast("binary").alias("content"))
    )
    sorted_blocks = packed_blocks.repartition(
        get_parallelism(lines.sparkSession), *_UPLOAD_KEY
    ).sortWithinPartitions(*block_key)
    return sorted_blocks.mapInArrow(
        compute_digests, "folder string, file_name string, size_bytes long, md5 string"
    )
