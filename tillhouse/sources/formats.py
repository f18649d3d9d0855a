"""Stream CSV and JSON files from the landing zone and parse them into untyped records.

Spark's CSV and JSON sources apply one schema to every file, fixed before the stream starts,
and do not number records. Files are therefore streamed as text. Each format's `parse` returns
compact rows that hold any number of records, with at least one row per file:

    file_name, modified_at   the file's relative path and modification time
    readable                 false if the file as a whole could not be parsed
    record_count, names      the number of records in the row, and their field names

Each format's `records` expands these into one row per record, and adds:

    source_row               the 1-based record number
    texts, quoted            arrays parallel to `names`, as expected by `functions.delivered.RawValue`

Reader options have the same names and semantics as Spark's. Unsupported options are rejected.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.model.entities import Entity
from tillhouse.shipping import ship_library
from tillhouse.sources.json_arrays import ArrayParser
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import cached, materialize
from tillhouse.storage.streams import file_stream

# By default Spark stops tracking a path after a week, and would treat a late overwrite as a new file.
_DISCOVERY_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
_RUN_SCHEMA = """
    file_name string, modified_at timestamp, readable boolean,
    names array<string>, source_rows array<bigint>, texts array<string>, quoted array<boolean>
"""

# The supported options for each format, each mapped to a regex for its valid values.
_BOOLEAN_PATTERN = "(?i)true|false"
_CSV_FIELD_OPTIONS = {
    "sep": ".+",
    "quote": ".",
    "escape": ".",
    "nullValue": ".*",
    "ignoreLeadingWhiteSpace": _BOOLEAN_PATTERN,
    "ignoreTrailingWhiteSpace": _BOOLEAN_PATTERN,
}
_CSV_FILE_OPTIONS = {
    "encoding": ".+",
    "multiLine": _BOOLEAN_PATTERN,
    "comment": ".",
    "header": "(?i)true",
}
_JSON_OPTIONS = {
    "encoding": ".+",
    "multiLine": "(?i)true",
    "allowUnquotedControlChars": _BOOLEAN_PATTERN,
    "allowNonNumericNumbers": _BOOLEAN_PATTERN,
}
_OPTION_ALIASES = {"delimiter": "sep", "charset": "encoding"}


def _validate_options(
    options: Mapping[str, str] | None, supported: Mapping[str, str]
) -> dict[str, str]:
    """Validate options and return them under their canonical names, with `encoding` as a Python codec name."""
    canonical_names = {name.lower(): name for name in supported} | _OPTION_ALIASES
    normalized = {
        canonical_names.get(name.lower(), name): value
        for name, value in (options or {}).items()
    }
    for name, value in normalized.items():
        if name not in supported or not re.fullmatch(supported[name], value):
            raise ValueError(
                f"The reader option {name}={value} cannot be honoured; there are: {', '.join(supported)}"
            )
    try:
        return normalized | {
            "encoding": codecs.lookup(normalized.get("encoding", "utf-8")).name
        }
    except LookupError:
        raise ValueError(
            f"The reader option encoding={normalized['encoding']} cannot be honoured"
        ) from None


def _is_enabled(options: Mapping[str, str], name: str) -> bool:
    return options.get(name, "").lower() == "true"


def _text_stream(folder: Location, batch_bytes: int, whole_files: bool) -> DataFrame:
    """Stream lines or whole files as text. Spark passes the bytes through without decoding them."""
    depth = len(re.split("/+", folder.uri))
    relative_path = F.split("_metadata.file_path", "/+", depth + 1)[depth]
    options = _DISCOVERY_OPTIONS | {
        "maxBytesPerTrigger": batch_bytes,
        "wholetext": whole_files,
    }
    columns = (
        "value",
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    return file_stream(
        folder,
        lambda reader: reader.load(folder.path, "text", **options).select(*columns),
    )


def _single_byte_alphabet(encoding: str) -> str:
    """Return the byte-to-character decoding table for an ASCII-compatible single-byte encoding."""
    characters = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if characters[:128] != list(map(chr, range(128))) or not all(characters):
        raise ValueError(
            f"The reader option encoding={encoding} cannot be honoured; CSV takes UTF-8 or single bytes"
        )
    return "".join(characters)


class CsvFiles:
    """Reads CSV files with a header. Large files are split across tasks unless `multiLine` is enabled."""

    def __init__(self, options: Mapping[str, str] | None = None):
        opts = _validate_options(options, _CSV_FIELD_OPTIONS | _CSV_FILE_OPTIONS)
        quote = opts.get("quote", '"')
        field_options = {
            name: value for name, value in opts.items() if name in _CSV_FIELD_OPTIONS
        }
        self._options = {"quote": quote, "escape": quote} | field_options
        self._separator = opts.get("sep", ",").replace(r"\t", "\t")
        self._alphabet = (
            None
            if opts["encoding"] == "utf-8"
            else _single_byte_alphabet(opts["encoding"])
        )
        self._multi_line = _is_enabled(opts, "multiLine")
        self._comment = opts.get("comment")

    def stream(self, folder: Location, batch_bytes: int) -> DataFrame:
        """Return a stream with one row per header or record."""
        lines_df = _text_stream(folder, batch_bytes, whole_files=self._multi_line)
        if self._alphabet:
            lines_df = lines_df.withColumn("value", self._decoded(F.col("value")))
        if self._multi_line:
            text = F.regexp_replace("value", "^\N{BYTE ORDER MARK}", "")
            lines_df = lines_df.withColumn(
                "value",
                F.explode(F.regexp_extract_all(text, F.lit(self._record_pattern()), 0)),
            )
        if self._comment:
            lines_df = lines_df.filter(~F.col("value").startswith(self._comment))
        return lines_df.filter(F.col("value") != "")

    @contextmanager
    def parsed(self, lines_df: DataFrame) -> Iterator[DataFrame]:
        """Cache the result of `parse` for reuse. Its two passes share one scan, as opening small files is slow."""
        with cached(lines_df), cached(self.parse(lines_df)) as parsed_df:
            yield parsed_df

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line against its own file's header. The header row is kept to represent the file."""
        # IDs are consecutive within a file block and deterministic across reads of that block.
        lines_df = lines_df.withColumn("line_id", F.monotonically_increasing_id())
        blocks_df = materialize(self._blocks(lines_df))
        width, max_fields = (
            n or 1
            for n in blocks_df.agg(
                F.max(self._most_fields("header")), F.max("widest")
            ).first()
        )
        joined_df = lines_df.join(
            self._split(blocks_df, "header", "names", width, max_fields),
            ["file_name", "block"],
        )
        row_number = F.col("line_id") + F.col("shift")
        return self._split(joined_df, "value", "texts", width, max_fields).select(
            "file_name",
            "modified_at",
            F.lit(True).alias("readable"),
            (row_number > 0).cast("int").alias("record_count"),
            "names",
            row_number.alias("source_row"),
            "texts",
        )

    @staticmethod
    def records(parsed_df: DataFrame) -> DataFrame:
        return parsed_df.filter("record_count > 0").withColumn(
            "quoted", F.lit(None).cast("array<boolean>")
        )

    def _decoded(self, raw: Column) -> Column:
        latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
        char_map = {
            chr(byte): character
            for byte, character in enumerate(self._alphabet)
            if character != chr(byte)
        }
        return (
            F.translate(latin1_text, "".join(char_map), "".join(char_map.values()))
            if char_map
            else latin1_text
        )

    def _record_pattern(self) -> str:
        """Build a regex for a comment or a record. Only fields that start with a quote can contain line breaks."""
        separator, quote, escape = map(
            re.escape,
            (self._separator, self._options["quote"], self._options["escape"]),
        )
        escaped = quote * 2 if escape == quote else f"{escape}(?s:.)"
        field = rf"(?:{quote}(?:[^{quote}{escape}]++|{escaped})*+{quote})?+(?:(?!{separator})[^\r\n])*+"
        record = f"{field}(?:{separator}{field})*+"
        return (
            rf"{re.escape(self._comment)}[^\r\n]*+|{record}"
            if self._comment
            else record
        )

    def _most_fields(self, line_col: str) -> Column:
        """Return an upper bound on the number of fields in a line."""
        return (
            F.octet_length(line_col)
            - F.octet_length(F.replace(line_col, F.lit(self._separator)))
            + 1
        )

    def _blocks(self, lines_df: DataFrame) -> DataFrame:
        """Return each block's file header, field count bound (`widest`) and line ID to line number offset (`shift`)."""
        file_window = Window.partitionBy("file_name").orderBy("block")
        blocks_df = lines_df.groupBy("file_name", "block").agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            F.min_by("value", "line_id").alias("first_line"),
            F.max(self._most_fields("value")).alias("widest"),
        )
        return blocks_df.select(
            "file_name",
            "block",
            "widest",
            F.first("first_line").over(file_window).alias("header"),
            (
                F.sum("lines").over(file_window) - F.col("lines") - F.col("first_id")
            ).alias("shift"),
        )

    def _split(
        self, rows: DataFrame, line_col: str, fields: str, width: int, max_fields: int
    ) -> DataFrame:
        """Replace `line_col` with an array of its first `width` fields. Empty and missing fields are null."""
        schema = ", ".join(f"field_{position} string" for position in range(width))
        parsed_df = rows.withColumn(
            line_col,
            F.from_csv(
                line_col, schema, self._options | {"maxColumns": str(max_fields + 1)}
            ),
        )
        return parsed_df.withColumn(fields, F.array(f"{line_col}.*")).drop(line_col)


class JsonArrayFiles:
    """Reads files that contain one complete JSON array of objects. Any other content is marked unreadable.

    A JSON array is not splittable, so each file is read by a single task, as with Spark's own
    multi-line JSON source.
    """

    def __init__(self, options: Mapping[str, str] | None = None):
        opts = _validate_options(options, _JSON_OPTIONS)
        parser_flags = _is_enabled(opts, "allowUnquotedControlChars"), _is_enabled(
            opts, "allowNonNumericNumbers"
        )
        self._parser = ArrayParser(opts["encoding"], *parser_flags)

    def stream(self, folder: Location, batch_bytes: int) -> DataFrame:
        """Return a stream with one row per file."""
        ship_library(folder.spark)
        return _text_stream(folder, batch_bytes, whole_files=True)

    def parsed(self, files_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache the result of `parse` for reuse."""
        return cached(self.parse(files_df))

    def parse(self, files_df: DataFrame) -> DataFrame:
        """Parse files into one row per run (a group of objects with the same fields)."""
        contents_df = files_df.select(
            "file_name", "modified_at", F.col("value").cast("binary").alias("content")
        )
        return contents_df.mapInArrow(self._parser, _RUN_SCHEMA).withColumn(
            "record_count", F.size("source_rows")
        )

    @staticmethod
    def records(parsed_df: DataFrame) -> DataFrame:
        slices = {
            name: F.expr(f"slice({name}, place * size(names) + 1, size(names))")
            for name in ("texts", "quoted")
        }
        return parsed_df.select(
            "*", F.posexplode("source_rows").alias("place", "source_row")
        ).withColumns(slices)


def file_format(
    entity: Entity, options: Mapping[str, str] | None = None
) -> CsvFiles | JsonArrayFiles:
    """Return the parser for an entity's files. Raises `ValueError` for an unsupported option."""
    return CsvFiles(options) if entity.file_format == "csv" else JsonArrayFiles(options)
