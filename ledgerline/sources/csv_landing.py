"""Read landing CSV files whose headers drift, binding values by header name.

With a supplied schema Spark binds CSV fields by position, so a file with
reordered headers would put values in the wrong columns.  This reader:

1. finds the distinct header lines of the files (only those reach the driver);
2. parses each line with an all-text schema in its own header's column order
   (header names normalised);
3. selects the columns by name, a column missing from a file reading NULL.

Landing folders hold many small files.  Spark's CSV reader sets up a parser and
its buffers for every file, which takes far longer than parsing a few lines, so
small files are read whole and one parser takes the lines of many.  Large files
go through the CSV reader, which splits them among tasks.

Every row carries its landing lineage from the file's metadata: ``file_name``
and ``landed_at`` (the file's modification time).  With ``bad_records`` the
rows also carry ``_corrupt_record``: the raw line when its field count differs
from its header's or it cannot be parsed.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
# Header-read threads: each read is one small request to the file system.
HEADER_READ_THREADS = 16
# Files up to this size are read whole, each as one row.
WHOLE_FILE_BYTES = 16 << 20


def normalize_name(name: str) -> str:
    """Trim, lower-case, and turn each space or hyphen into ``_`` (`` Branch-ID `` -> ``branch_id``)."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def _local_path(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None


def _read_first_line(spark: SparkSession, path: str) -> str:
    local = _local_path(path)
    if local is not None:
        with open(local, encoding="utf-8", newline="") as fh:
            return fh.readline().rstrip("\r\n")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Normalised header names of each file."""
    with ThreadPoolExecutor(HEADER_READ_THREADS) as pool:
        lines = list(pool.map(lambda p: _read_first_line(spark, p), paths))
    return {p: header_names(line) for p, line in zip(paths, lines)}


def header_names(line: str) -> list[str]:
    return [normalize_name(h) for h in _split_header(line.removeprefix("\ufeff"))]


def _split_header(line: str) -> list[str]:
    names, cur, quoted = [], [], False
    i = 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            names.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    names.append("".join(cur))
    return names


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> list[str]:
    """Paths of the files under ``folder`` matching ``pattern`` (file listing only, no content)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                    .option("recursiveFileLookup", "true").load(folder).select("path", "modificationTime"))
    return [r.path for r in listing.orderBy("modificationTime", "path").collect()]


def with_content(files: DataFrame) -> DataFrame:
    """``path``, ``file_name``, ``landed_at`` and ``content`` of a batch or stream of Spark's binary file source.

    Large files have no content here and are not opened.
    """
    lineage = ["path", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at")]
    small = files.where(F.col("length") <= WHOLE_FILE_BYTES).select(*lineage, "content")
    large = files.where(F.col("length") > WHOLE_FILE_BYTES).select(*lineage, F.lit(None).cast("binary").alias("content"))
    return small.unionByName(large)


def read_files(spark: SparkSession, paths: list[str], columns: list[str] | None = None,
               bad_records: bool = False, null_value: str = "") -> DataFrame:
    """Read CSV files as text columns bound by header name (see ``parse_files``)."""
    if not paths:
        raise ValueError("no files to read")
    return parse_files(with_content(spark.read.format("binaryFile").load(paths)), columns, bad_records, null_value)


def parse_files(files: DataFrame, columns: list[str] | None = None, bad_records: bool = False, null_value: str = "") -> DataFrame:
    """Rows of the CSV files in ``files`` (see ``with_content``) as text columns bound by header name.

    ``columns`` fixes the leading output columns (known table columns);
    columns first seen in these files follow, in order of first appearance.
    ``null_value`` is the text that stands for NULL (by default an empty
    field; a dialect that writes NULL as e.g. ``\\N`` keeps empty text apart).
    """
    spark = files.sparkSession
    # as in Spark's CSV reader, blank lines do not count and the first other line is the header
    text = F.col("content").cast("string")
    header = F.regexp_substr(text, F.lit(r"[^\r\n]*[^\x00-\x20][^\r\n]*"))
    large = F.when(F.col("content").isNull(), F.col("path"))
    found = (files.groupBy(header.alias("header"), large.alias("large"))
                  .agg(F.min(F.struct("landed_at", "file_name")).alias("first")).orderBy("first").collect())
    headers = read_headers(spark, [row.large for row in found if row.large])
    small_groups: OrderedDict[tuple[str, ...], list[str]] = OrderedDict()
    large_groups: OrderedDict[tuple[str, ...], list[str]] = OrderedDict()
    wide = list(columns or [])
    for row in found:
        if row.large:
            names = headers[row.large]
            large_groups.setdefault(tuple(names), []).append(row.large)
        elif row.header is not None:
            names = header_names(row.header)
            small_groups.setdefault(tuple(names), []).append(row.header)
        else:
            continue  # an empty file
        wide += [c for c in names if c not in wide]

    options = {"escape": '"', "nullValue": null_value, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    out = wide + [CORRUPT] * bad_records
    lineage = ["file_name", "landed_at"]

    def schema(header: tuple[str, ...]) -> str:
        return ", ".join(f"`{c}` string" for c in [*header, *[CORRUPT] * bad_records])

    def value(name: str, parsed: dict[str, tuple[str, ...]]) -> Column:
        """The value of column ``name``: a line is parsed by its own header only, all others are NULL."""
        having = [F.col(row)[name] for row, header in parsed.items() if name in header or name == CORRUPT]
        return (F.coalesce(*having) if having else F.lit(None).cast("string")).alias(name)

    parsed = {f"_row{i}": header for i, header in enumerate(small_groups)}
    # only blanks stand before the header, so its text is first found where it stands;
    # \r\n splits twice, which leaves a blank line more to drop
    body = F.substr("_text", F.instr("_text", F.col("_header")) + F.length("_header"))
    split = files.select(*lineage, text.alias("_text"), header.alias("_header")).where(F.col("_header").isNotNull())
    # the outer form, as Spark would split every file once more to see whether it has lines
    rows = split.select(*lineage, "_header", F.explode_outer(F.split(body, r"[\r\n]")).alias("_line"))
    rows = rows.where(F.col("_line").rlike(r"[^\x00-\x20]"))
    rows = rows.select(*lineage, *[F.when(F.col("_header").isin(small_groups[header]), F.from_csv("_line", schema(header), options)).alias(row)
                                   for row, header in parsed.items()])
    result = rows.select(*[value(c, parsed) for c in wide], *lineage, *[value(CORRUPT, parsed)] * bad_records)
    for header, paths in large_groups.items():
        part = spark.read.schema(schema(header)).options(header=True, **options).csv(paths)
        chosen = [F.col(f"`{c}`") if c in header or c == CORRUPT else F.lit(None).cast("string").alias(c) for c in out]
        result = result.unionByName(part.select(*chosen, F.col("_metadata.file_name").alias("file_name"),
                                                F.col("_metadata.file_modification_time").alias("landed_at")))
    return result


def split_bad_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without ``_corrupt_record``, bad lines as ``file_name``, ``raw_record``).

    ``parsed`` must be materialised first (written or checkpointed): a query
    that reads only the corrupt-record column from raw CSV is rejected, and
    pruned columns would hide lines with too many or too few fields.
    """
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("raw_record"))
    return good, bad
