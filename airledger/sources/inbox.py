"""The landing folder for dated feed files.

A delivery is named ``<stem>_data_YYYYMMDD.csv``. It is a single CSV file or, where one writer
would be too slow, a folder of that name with CSV part files ordered by name. Parts may arrive
separately, so a folder is complete only once it contains an empty ``COMPLETE`` marker file.
Spark's ``_SUCCESS`` marker also works, but is hidden from streams, which only detect it when the
next file arrives. Every CSV file starts with a header line. Fields never contain line breaks, so
large files can be split and read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.feeds import FEEDS, Feed
from airledger.sources.files import Files

# The CSV dialect: a header line, embedded quotes escaped by doubling, and no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ARCHIVE_SUFFIX = "_Processed"
COMPLETE = "COMPLETE"

# Missing line endings can merge any number of records, and the CSV parser fails on too many fields.
# Read files as raw lines, using a delimiter that never occurs in the data, and parse them later.
_RAW_LINE_OPTIONS = {
    **CSV_OPTIONS,
    "sep": "\uffff\ufffe\ufdd0",
    "quote": "\ufdd1",
    "escape": "\ufdd1",
}
_MAX_PARSED_FIELDS = 20_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Inbox:
    """Reads, writes and archives the feed deliveries in a landing folder."""

    def __init__(
        self, spark: SparkSession, folder: str, archive_folder: str | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.archive_folder = (archive_folder or f"{self.folder}/archive").rstrip("/")
        self._files = Files(spark)

    def dates(self, feeds: Iterable[Feed] = FEEDS) -> list[date]:
        """Return the sorted dates for which any of ``feeds`` has a complete delivery pending."""
        return sorted(
            {
                d
                for feed in feeds
                for d, complete in self.arrivals(feed).items()
                if complete
            }
        )

    def arrivals(self, feed: Feed) -> dict[date, bool]:
        """Map each of the feed's file dates in the inbox to whether its delivery is complete."""
        pattern = re.compile(rf"{feed.stem}_data_([0-9]{{8}})\.csv")
        matches = map(pattern.fullmatch, self._files.names(self.folder))
        dates = sorted(
            {_try_parse_date(match[1]) for match in matches if match} - {None}
        )
        return {file_date: self.is_complete(feed, file_date) for file_date in dates}

    def is_complete(self, feed: Feed, file_date: date) -> bool:
        path = f"{self.folder}/{feed.file_name(file_date)}"
        return any(
            map(self._files.is_file, [path, f"{path}/{COMPLETE}", f"{path}/_SUCCESS"])
        )

    def files(self, feed: Feed, file_date: date) -> list[str]:
        """List the CSV files received for a date, as paths relative to the inbox."""
        name = feed.file_name(file_date)
        if self._files.is_file(f"{self.folder}/{name}"):
            return [name]
        parts = self._files.names(f"{self.folder}/{name}")
        return [f"{name}/{part}" for part in parts if part != COMPLETE]

    def read(self, feed: Feed, dates: Collection[date] | None = None) -> DataFrame:
        """Read records for ``dates`` (default: all), skipping missing or incomplete deliveries."""
        dates = self.arrivals(feed) if dates is None else dates
        names = [feed.file_name(d) for d in dates if self.is_complete(feed, d)]
        return self.read_files(feed, names)

    def read_files(self, feed: Feed, names: Sequence[str]) -> DataFrame:
        """Read records from the given files or folders in the inbox.

        ``position`` is a struct of the part file name, block offset and row order in the block.
        """
        header = ",".join(feed.field_names)
        lines = self.spark.read.options(**_RAW_LINE_OPTIONS).csv(
            [f"{self.folder}/{name}" for name in names], schema=f"`{header}` string"
        )
        # Use a generator so each line is parsed once, however many predicates use its fields.
        records = lines.select(
            _extract_file_date("_metadata.file_path"),
            F.col("_metadata.file_name").alias("_part"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.inline(F.array(_parse_fields(feed, F.col(f"`{header}`")))),
        )
        row_id = F.monotonically_increasing_id().alias("place")
        position = (
            [F.struct("_part", "_block", row_id).alias("position")]
            if feed.ordered
            else []
        )
        return records.select("file_date", *feed.texts(), *position)

    def read_typed(
        self, feed: Feed, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the well-formed records into typed columns, without applying business rules."""
        valid_records = self.read(feed, dates).filter(~feed.unreadable())
        return valid_records.select(
            "file_date", *[field.typed() for field in feed.fields]
        )

    def watch(self, feed: Feed) -> DataFrame:
        """Return a stream that emits the ``file_date`` of each feed file as it arrives.

        A delivery's part files may span several micro-batches, so use ``read`` to load its
        records once it is complete.
        """
        self._files.make_folder(self.folder)
        reader = self.spark.readStream.format("binaryFile").option(
            "maxFileAge", "36500d"
        )
        pattern = f"{self.folder}/{feed.stem}_data_{'[0-9]' * 8}.csv"
        return (
            reader.schema(_BINARY_FILE_SCHEMA)
            .load(pattern)
            .select(_extract_file_date("path"))
            .dropna()
        )

    def deliver(self, feed: Feed, records: DataFrame) -> None:
        """Write one delivery per ``file_date``, publishing each atomically with a rename."""
        if feed.ordered:
            sort_cols = ["file_date", "position"]
            records = records.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        writer = records.select("file_date", *feed.field_names).write.options(
            **CSV_OPTIONS
        )
        with self._files.draft_folder(self.folder) as temp_folder:
            writer.partitionBy("file_date").csv(f"{temp_folder}/lines")
            for partition in self._files.names(f"{temp_folder}/lines"):
                folder = f"{temp_folder}/lines/{partition}"
                parts = self._files.names(folder)
                file_date = date.fromisoformat(partition.removeprefix("file_date="))
                if len(parts) > 1:
                    self._files.publish_text(f"{folder}/{COMPLETE}", "")
                self._files.move(
                    f"{folder}/{parts[0]}" if len(parts) == 1 else folder,
                    f"{self.folder}/{feed.file_name(file_date)}",
                )

    def archive(self, file_name: str) -> None:
        """Move a delivery to the archive folder, unless an earlier attempt already did.

        A redelivery with the same name gets a numeric suffix, so both copies are kept.
        """
        source = f"{self.folder}/{file_name}"
        target = base_target = f"{self.archive_folder}/{file_name}{ARCHIVE_SUFFIX}"
        suffixes = count(2)
        while self._files.exists(target):
            target = f"{base_target}_{next(suffixes)}"
        if self._files.exists(source) or target == base_target:
            self._files.move(source, target)


def _parse_fields(feed: Feed, line: Column) -> Column:
    """Parse a CSV line into a struct.

    A line with too many fields is left unparsed in the feed's first field, so it fails validation.
    """
    names = ["_", *feed.field_names]
    unparsed = F.struct(
        *[(line if name == names[1] else F.lit(None)).alias(name) for name in names]
    )
    is_long = F.octet_length(line) >= _MAX_PARSED_FIELDS
    has_too_many_fields = is_long & (
        F.substring_index(line, ",", _MAX_PARSED_FIELDS) != line
    )
    # Prepend an empty field so that the parser does not strip a leading byte order mark.
    parsed = F.from_csv(
        F.concat(F.lit(","), line), f"_ string, {feed.csv_schema}", CSV_OPTIONS
    )
    return F.when(has_too_many_fields, unparsed).otherwise(parsed)


def _extract_file_date(path_col: str) -> Column:
    date_str = F.substring(F.substring_index(path_col, "_data_", -1), 1, 8)
    return F.try_to_date(date_str, "yyyyMMdd").alias("file_date")


def _try_parse_date(date_str: str) -> date | None:
    try:
        return date.fromisoformat(date_str)
    except ValueError:
        return None
