"""The stage: a folder of uploaded files, with one subfolder per feed.

Spark treats some file names specially: it ignores ``_a.csv``, fails on ``01:00.csv`` and decompresses ``a.csv.gz``.
:func:`write_lines_to_stage` stores such uploads as ``~<percent-encoded name>~``, which listings and loads decode.

A large upload is split into part files in a ``~<name>~parts`` folder, which is committed atomically. Each part is
suffixed with its first line number, as in ``~<name>~1001``. Listings and loads treat the parts as a single file.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.session import get_parallelism, pin, run_concurrently
from tillhouse.sources.checksums import compute_file_checksums
from tillhouse.sources.files import Folder, TemporaryFolder, escape_glob

# Spark must hold an entire file in memory to hash it, so larger files are read in chunks.
MAX_BYTES_HASHED_IN_MEMORY = 64 * 1024 * 1024
LINES_PER_PART = 250_000

_UPLOAD_KEY = ["folder", "file_name"]
_ENCODED_NAME_PATTERN = r"^~([^~]*)~([0-9]*)$"
_PARTS_DIR = "parts"
_COMPRESSED_NAME_PATTERN = r"(?i).*\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|xz|lzo)$"
# Printable ASCII, excluding characters and suffixes reserved by Hadoop, Spark or this module.
_PLAIN_NAME_PATTERN = re.compile(r"(?![_.~])(?!.*[:/\\=])[ -~]+(?<!\._COPYING_)")


def parse_upload_name(stored_name_col: str) -> Column:
    """Decode a file name column from scan metadata into the original upload name, aliased as ``file_name``."""
    return _decode_name(_unescape_name(stored_name_col)).alias("file_name")


def parse_first_line_no(stored_name_col: str) -> Column:
    """Return the line number at which a stored file starts within its upload."""
    return F.coalesce(_parse_part_no(stored_name_col), F.lit(1))


def get_relative_path(stored_name: str) -> str:
    """Return a stored file's path relative to its feed's folder."""
    match = re.match(_ENCODED_NAME_PATTERN, stored_name)
    return (
        f"~{match[1]}~{_PARTS_DIR}/{stored_name}" if match and match[2] else stored_name
    )


def get_feed_paths(spark: SparkSession, stage: str, folder: str) -> list[str]:
    """Return the paths of a feed's folder and multipart uploads, or an empty list if the folder does not exist."""
    root = Folder(spark, stage)
    if not root.exists():
        raise FileNotFoundError(f"There is no stage at {root.url}")
    relative_paths = (
        [folder, *root.glob(f"{escape_glob(folder)}/~*~{_PARTS_DIR}")]
        if root.exists(folder)
        else []
    )
    return [f"{root.url}/{path}" for path in relative_paths]


def build_uploads_glob(folder: Folder) -> str:
    """Build a glob for a streaming source that matches the current and future paths from :func:`get_feed_paths`."""
    parent, _, name = escape_glob(folder.url).rpartition("/")
    return f"{parent}/{{{name},{name}/~*~{_PARTS_DIR}}}"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the :func:`parse_upload_name` result and ``file_path`` for each file in ``paths`` without opening it."""
    files = spark.read.format("binaryFile").load([escape_glob(path) for path in paths])
    return files.select(
        parse_upload_name("_metadata.file_name"), F.col("path").alias("file_path")
    )


def list_stage(
    spark: SparkSession,
    stage: str,
    max_bytes_in_memory: int = MAX_BYTES_HASHED_IN_MEMORY,
) -> DataFrame:
    """Return the folder, name, size and MD5 checksum of every non-empty upload.

    Compressed files are always hashed in memory, because reading them in chunks would decompress them.
    """
    root = Folder(spark, stage).url
    relative_path = F.substr(
        _unescape_name("_metadata.file_path"), F.lit(len(root) + 2)
    )
    folder = F.regexp_replace(relative_path, f"(^|/)(~[^~]*~{_PARTS_DIR}/)?[^/]*$", "")
    folder = F.array_join(F.transform(F.split(folder, "/"), _decode_name), "/")
    key_columns = [folder.alias("folder"), parse_upload_name("_metadata.file_name")]
    size = F.col("_metadata.file_size")
    part_no = _parse_part_no("_metadata.file_name")
    is_small = part_no.isNull() & (
        (size <= max_bytes_in_memory)
        | F.col("_metadata.file_name").rlike(_COMPRESSED_NAME_PATTERN)
    )

    def read_files(file_format: str) -> DataFrame:
        return (
            spark.read.format(file_format)
            .options(recursiveFileLookup=True, lineSep="\n")
            .load(escape_glob(root))
        )

    small_files = (
        read_files("binaryFile")
        .filter(is_small)
        .select(*key_columns, size.alias("size_bytes"), F.md5("content"))
    )
    position = {
        "part": parse_first_line_no("_metadata.file_name"),
        "split": F.col("_metadata.file_block_start"),
    }
    position = [
        column.alias(name) for name, column in (position | {"part_bytes": size}).items()
    ]
    return compute_file_checksums(
        read_files("text").filter(~is_small).select(*key_columns, *position, "value")
    ).union(small_files)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return the uploads in ``lines`` that duplicate an earlier upload in the same folder, with the original's name.

    Loads identify files by name, so these uploads would insert duplicate records. Candidates are found with an
    order-independent hash of the numbered lines, which scales to large files, and then verified line by line.
    """
    line_columns = ["line_no", "line_text"]
    fingerprint = {
        "size_bytes": F.sum(F.octet_length("line_text") + 2),
        "lines": F.count("*"),
        "hashes": F.array(
            F.bit_xor(F.xxhash64(*line_columns)),
            F.bit_xor(F.xxhash64(*line_columns[::-1])),
        ),
    }
    files = pin(
        lines.groupBy(*_UPLOAD_KEY).agg(
            *[agg_expr.alias(name) for name, agg_expr in fingerprint.items()]
        )
    )
    originals = files.groupBy("folder", *fingerprint).agg(
        F.min("file_name").alias("original_name")
    )
    candidates = pin(
        skew_join(files, originals, ["folder", *fingerprint]).filter(
            "file_name != original_name"
        )
    )

    candidate_lines = skew_join(
        lines, candidates.select(*_UPLOAD_KEY, "original_name"), _UPLOAD_KEY
    )
    original_lines = lines.withColumnRenamed("file_name", "original_name")
    original_lines = skew_join(
        original_lines,
        candidates.select("folder", "original_name").distinct(),
        ["folder", "original_name"],
    )
    mismatches = (
        candidate_lines.join(
            original_lines, ["folder", "original_name", *line_columns], "left_anti"
        )
        .select(*_UPLOAD_KEY)
        .distinct()
    )
    return candidates.join(mismatches, _UPLOAD_KEY, "left_anti").select(
        *_UPLOAD_KEY, "original_name", "size_bytes"
    )


def write_lines_to_stage(
    lines: DataFrame,
    stage: str,
    lines_per_part: int = LINES_PER_PART,
    resume: bool = False,
) -> None:
    """Reconstruct staged files from rows of ``folder, file_name, line_no, line_text``.

    Lines are written unchanged with CRLF endings, and large uploads are written by multiple tasks. Each upload is
    committed atomically and never overwrites another. An existing name raises an error unless ``resume`` is set
    to continue an interrupted run, in which case that upload is skipped.
    """
    spark = lines.sparkSession
    key = F.concat_ws(
        "_", F.xxhash64(*_UPLOAD_KEY), F.xxhash64(*_UPLOAD_KEY[::-1])
    ).alias("upload")
    first_line = (F.col("line_no") - (F.col("line_no") - 1) % lines_per_part).alias(
        "first_line"
    )
    sorted_lines = (
        lines.select(*_UPLOAD_KEY, first_line, "line_no", "line_text")
        .repartition(get_parallelism(spark), *_UPLOAD_KEY, "first_line")
        .select(key, "first_line", "line_no", "line_text")
        .sortWithinPartitions("upload", "first_line", "line_no")
    )
    writer = (
        sorted_lines.drop("line_no")
        .write.partitionBy("upload", "first_line")
        .option("maxRecordsPerFile", 0)
    )
    with TemporaryFolder(spark, stage, "_unpacking") as temp_dir:
        write = partial(
            writer.mode("append").text, temp_dir.url, compression="none", lineSep="\r\n"
        )
        _, uploads = run_concurrently(
            spark,
            [
                write,
                lines.select(*_UPLOAD_KEY).distinct().select(key, *_UPLOAD_KEY).collect,
            ],
        )
        if unsafe_folders := sorted(
            {folder for _, folder, _ in uploads if ".." in folder.split("/")}
        ):
            raise ValueError(f"The folders {unsafe_folders} lie outside the stage")
        root = Folder(spark, stage)
        parts = defaultdict(dict)
        for path in root.glob(f"{temp_dir.name}/upload=*/first_line=*/part-*"):
            upload, first_line_no = (
                segment.partition("=")[2] for segment in path.split("/")[1:3]
            )
            parts[upload][first_line_no] = path
        run_concurrently(
            spark,
            [
                partial(_commit_upload, root, parts[upload], *names, resume)
                for upload, *names in uploads
            ],
        )


def _commit_upload(
    stage: Folder, parts: dict[str, str], folder: str, name: str, resume: bool
) -> None:
    """Publish an upload's ``parts`` with a single final rename, like Spark's own commit protocol."""
    folder = "/".join(map(_to_stored_name, folder.split("/")))
    file_path = f"{folder}/{_to_stored_name(name)}"
    multipart_path = f"{folder}/{_encode_name(name)}{_PARTS_DIR}"
    if stage.exists(file_path) or stage.exists(multipart_path):
        if resume:
            return
        raise FileExistsError(f"{stage.url}/{folder} has an upload {name!r} already")
    stage.make(folder)
    first_part, *other_parts = parts.values()
    if other_parts:
        temp_parts_dir = first_part.rpartition("/")[0]
        for first_line, path in parts.items():
            stage.move(path, f"{temp_parts_dir}/{_encode_name(name)}{first_line}")
        stage.move(temp_parts_dir, multipart_path)
    else:
        stage.move(first_part, file_path)


def _to_stored_name(name: str) -> str:
    return (
        name
        if _PLAIN_NAME_PATTERN.fullmatch(name)
        and not re.match(_COMPRESSED_NAME_PATTERN, name)
        else _encode_name(name)
    )


def _encode_name(name: str) -> str:
    return f"~{quote_plus(name).replace('~', '%7E')}~"


def _decode_name(name: Column) -> Column:
    return F.coalesce(
        F.when(
            name.rlike(_ENCODED_NAME_PATTERN),
            F.try_url_decode(F.regexp_extract(name, _ENCODED_NAME_PATTERN, 1)),
        ),
        name,
    )


def _parse_part_no(stored_name_col: str) -> Column:
    return F.regexp_extract(stored_name_col, _ENCODED_NAME_PATTERN, 2).try_cast("long")


def _unescape_name(name: str) -> Column:
    """URL-decode a name from scan metadata, preserving literal plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
