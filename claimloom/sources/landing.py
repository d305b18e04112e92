"""Read and write the CSV source files in the landing folder as lines of text.

A source file is either a single file, identified by its relative path, or a series of chunks in
``piece=<number>-<file name hash>`` folders. Chunking lets :func:`write_deliveries` write a large
file in parallel, with a name of any length. The ``_names`` table maps hashes to the original names.
Every physical file starts with the format's header lines.

Spark reads the splits of a large file in parallel, so lines are numbered per ``segment`` (one
split of one physical file). In each segment, data line numbers start after the header lines.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.delimited import RELEASE_CSV, FileFormat
from claimloom.operators.joins import lookup
from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import Location, file_stream_reader
from claimloom.tables import RELEASE_COLUMNS

FILE_NAME_TABLE = "_names"

_MIN_CHUNK_LINES = 5_000
_MAX_CHUNK_LINES = 1_000_000

_CHUNK_PATH_PATTERN = re.compile(r"(?:^|/)piece=(-?[0-9]+)-([0-9a-f]{64})/[^/]+$")

# Spark skips names that start with a dot, or with an underscore unless they are partitions.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_METADATA_NAMES = ("_SUCCESS", "_temporary", FILE_NAME_TABLE)


class LandingFolder:
    """Reads source files as rows of ``file_name``, ``segment``, ``line_no`` and ``line``."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = RELEASE_CSV
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._folder = Location(spark, path)
        self._locate = _make_line_locator(
            self._folder.absolute_path(), file_format.header_lines
        )

    def files(self) -> DataFrame:
        """List the ``file_name`` and ``file_path`` of each physical file without opening it."""
        listing_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        files_df = self._placed(listing_df).select(
            "place.file_name", F.col("path").alias("file_path")
        )
        return self.named(files_df)

    def hidden_names(self) -> Iterator[str]:
        """Yield the hidden files and folders that Spark skips, so that they can be reported."""
        for path in self._folder.find("[._]*"):
            *parents, name = path.split("/")
            parents_visible = not any(map(_HIDDEN_NAME_PATTERN.fullmatch, parents))
            if (
                parents_visible
                and _HIDDEN_NAME_PATTERN.fullmatch(name)
                and name not in _METADATA_NAMES
            ):
                yield path

    def lines(self, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of all files, or only of ``file_paths`` if given."""
        paths = (
            self.path
            if file_paths is None
            else [_escape_glob(path) for path in file_paths]
        )
        return self.named(
            self._numbered(self.spark.read.text(paths, recursiveFileLookup=True))
        )

    def line_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream the lines of new files. Callers must apply :meth:`named` to each micro-batch."""
        reader = file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return self._numbered(reader.text(self.path))

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the hashed ``file_name`` of chunked files with the original name."""
        name_table = self._folder / FILE_NAME_TABLE
        if not name_table.exists():
            return df
        reader = self.spark.read.schema("file_name string, real_name string")
        joined_df = lookup(
            df, reader.parquet(f"{name_table.path}/*.parquet"), ["file_name"], "left"
        )
        resolved_name = F.coalesce("real_name", "file_name")
        return joined_df.withColumn("file_name", resolved_name).drop("real_name")

    def _placed(self, scan_df: DataFrame) -> DataFrame:
        split_key = F.concat_ws(
            " ", "_metadata.file_block_start", "_metadata.file_path"
        )
        return scan_df.withColumn("place", self._locate(split_key))

    def _numbered(self, text_df: DataFrame) -> DataFrame:
        return self._placed(text_df).select(
            "place.file_name",
            F.struct("place.piece", "place.offset").alias("segment"),
            "place.line_no",
            F.col("value").alias("line"),
        )


def write_deliveries(
    lines_df: DataFrame,
    path: str,
    file_format: FileFormat = RELEASE_CSV,
    *,
    grouped_by: Sequence[str] = (),
    piece_lines: int | None = None,
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line``) to a new landing folder.

    Each source file is split into chunks of ``piece_lines`` lines, by default half the average
    lines per task. The ``grouped_by`` columns become partition folders above the chunks.
    """
    num_partitions = get_shuffle_partitions(lines_df.sparkSession)
    name_hash = F.sha2("file_name", 256)
    if piece_lines is None:
        piece_lines = min(
            max(lines_df.count() // (2 * num_partitions), _MIN_CHUNK_LINES),
            _MAX_CHUNK_LINES,
        )
    chunked_df = lines_df.withColumn(
        "number", F.floor((F.col("line_no") - 1) / piece_lines)
    )
    # Add default header lines to every chunk that lacks the source file's own.
    missing_header_count = file_format.header_lines - F.count_if(
        file_format.is_header(F.col("line_no"))
    )
    header = F.lit(file_format.delimiter.join(RELEASE_COLUMNS))
    headers_df = (
        chunked_df.groupBy(*grouped_by, "file_name", "number")
        .agg(F.array_repeat(header, missing_header_count.cast("int")).alias("line"))
        .withColumn("line", F.explode("line"))
    )
    chunk_key = F.concat_ws("-", "number", name_hash).alias("piece")
    partition_columns = [*grouped_by, "piece"]
    (
        chunked_df.unionByName(headers_df, allowMissingColumns=True)
        .select(*grouped_by, chunk_key, "line", "line_no")
        .repartition(num_partitions, *partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(path)
    )
    names_df = lines_df.select("file_name").distinct().select(name_hash, "file_name")
    names_df.toDF("file_name", "real_name").write.parquet(f"{path}/{FILE_NAME_TABLE}")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _make_line_locator(root: str, header_lines: int):
    """Build a UDF that derives each row's source file position from its split's offset and URI.

    The text source has no row index, and a window function would shuffle every line. The UDF
    instead counts each split's rows as they are read. The line contents stay in the JVM, and the
    UDF is self-contained, so executors do not need this package installed.
    """

    def parse_file_uri(uri: str) -> tuple[str, int]:
        relative_path = unquote(urlsplit(uri).path).removeprefix(f"{root}/")
        chunk_match = _CHUNK_PATH_PATTERN.search(relative_path)
        return (
            (chunk_match[2], int(chunk_match[1])) if chunk_match else (relative_path, 0)
        )

    @F.arrow_udf("file_name string, piece bigint, offset bigint, line_no bigint")
    def locate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, line_no = None, 0
        for batch in batches:
            runs, positions = pc.run_end_encode(batch), []
            for split, row_count in zip(
                runs.values.to_pylist(), np.diff(runs.run_ends, prepend=0)
            ):
                offset, _, uri = split.partition(" ")
                if split != current_split:
                    current_split = split
                    line_no = 1 if offset == "0" else header_lines + 1
                columns = [
                    pa.repeat(value, row_count)
                    for value in (*parse_file_uri(uri), int(offset))
                ]
                columns.append(pa.array(np.arange(line_no, line_no + row_count)))
                positions.append(
                    pa.StructArray.from_arrays(
                        columns, ["file_name", "piece", "offset", "line_no"]
                    )
                )
                line_no += row_count
            yield pa.concat_arrays(positions)

    return locate.asNondeterministic()
