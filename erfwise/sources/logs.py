"""Parsing of shipped job-log lines into structured records.

A log file mixes JSON records with plain-text lines (alerts, ``time - LEVEL -
message`` lines, truncated records, blanks).  Text is parsed where it lies, by
the task that read it; only the de-duplication of re-delivered lines shuffles,
on ``(log_file, byte_offset)``.  Re-delivered copies carry the same text, so
queries filter first and de-duplicate second, which shuffles only the rows
they keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_KEY = ("log_file", "byte_offset")

#: Known fields of a JSON log record and their types.
RECORD_FIELDS = (
    ("level", T.StringType()), ("component", T.StringType()), ("message", T.StringType()),
    ("file", T.StringType()), ("line", T.IntegerType()), ("exception", T.StringType()),
    ("mount_point", T.StringType()), ("path", T.StringType()), ("source", T.StringType()),
    ("destination", T.StringType()), ("error", T.StringType()), ("error_type", T.StringType()),
    ("reason", T.StringType()), ("issue", T.StringType()), ("status", T.StringType()),
    ("file_count", T.LongType()), ("expected", T.LongType()), ("found", T.LongType()),
    ("row_count", T.LongType()), ("rows_processed", T.LongType()),
    ("execution_time_seconds", T.DoubleType()),
)

_CORRUPT = "_corrupt_record"
_JSON_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in RECORD_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())])

#: Columns of a parsed log record, in order.
RECORD_COLUMNS = ("log_file", "byte_offset", "raw", "is_json", "timestamp") + tuple(
    name for name, _ in RECORD_FIELDS)

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


#: White space JSON allows around a value.
JSON_SPACE = " \t\r\n"


def _braced(raw: Column) -> Column:
    trimmed = F.btrim(raw, F.lit(JSON_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def _is_object(raw: Column, flagged: Column) -> Column:
    """True when the whole text (outer white space aside) is one JSON object.

    Lines the record parser flagged may hold fields of another type; they are read
    again as an object of any fields.
    """
    any_fields = F.from_json(raw, "map<string,string>", {"allowSingleQuotes": "false"})
    single = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    return F.coalesce(_braced(raw) & single & (~flagged | any_fields.isNotNull()), F.lit(False))


def iso_utc_timestamp(text: Column) -> Column:
    """ISO ``YYYY-MM-DDTHH:MM:SS[.fff][Z]`` text as a UTC instant; null if malformed."""
    zoned = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))


#: The parser gives a number, truth value, object or list in a text field as text that looks like this.
_MAYBE_NO_TEXT = r"^(?:[-0-9{\[]|(?:true|false)$)"


def _parsed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line as ``raw`` with its record as a struct ``_p``, not checked yet.

    ``explode`` keeps the struct a value of its own.  Filters on its fields would
    otherwise be moved below, and each of them would parse the line again.
    """
    record = F.from_json("value", _JSON_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT,
                                                 "allowSingleQuotes": "false"})
    return lines.select(*LINE_KEY, *keep, F.col("value").alias("raw"), F.explode(F.array(record)).alias("_p"))


def _fields(record: str, raw: Column | None = None) -> list[Column]:
    """The known fields of a record; given ``raw``, text fields are null where the line has another type.

    No other type looks like a timestamp.
    """
    def field(name: str, kind: T.DataType) -> Column:
        value = F.col(f"{record}.{name}")
        if raw is None or not isinstance(kind, T.StringType):
            return value
        given = F.try_variant_get(F.try_parse_json(raw), f"$.{name}", "variant")
        return F.when(~value.rlike(_MAYBE_NO_TEXT) | (F.schema_of_variant(given) == "STRING"), value)

    return [iso_utc_timestamp(F.col(f"{record}.timestamp")).alias("timestamp"),
            *(field(name, kind).alias(name) for name, kind in RECORD_FIELDS)]


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every delivered line with its parsed fields (no de-duplication).

    Fields of the wrong JSON type are null; unknown fields are ignored; a line
    that is not a JSON object has only ``raw`` and ``is_json`` filled.  Columns named
    in ``keep`` are carried through unchanged.
    """
    valid = _is_object(F.col("raw"), F.col(f"_p.{_CORRUPT}").isNotNull())
    flagged = _parsed(lines, keep).select(*LINE_KEY, *keep, "raw", valid.alias("is_json"), "_p")
    kept = flagged.withColumn("_r", F.when(F.col("is_json"), F.col("_p")))
    return kept.select(*LINE_KEY, *keep, "raw", "is_json", *_fields("_r", F.col("raw")))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Each delivered line once: re-delivered copies are identical, so equal rows are one."""
    return df.distinct()


def log_records(lines: DataFrame) -> DataFrame:
    """The parsed log table: one row per distinct line, non-JSON lines kept and flagged.

    Raw lines are de-duplicated first, so the shuffle carries the text once and
    parsing runs, spread over the shuffle's partitions, on distinct lines only.
    """
    unique = distinct_lines(lines.select(*LINE_KEY, "value"))
    return parse_lines(unique).select(*RECORD_COLUMNS)


def is_parsed(df: DataFrame) -> bool:
    """Whether ``df`` is already the parsed log table (one row per distinct line)."""
    return "is_json" in df.columns and "raw" in df.columns


def json_records(lines: DataFrame, condition: Column | None = None,
                 columns: dict[str, Column] | tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Distinct JSON records, optionally filtered and projected before the shuffle.

    ``columns`` are names, or names with what to compute under them.

    ``lines`` is either delivered raw lines, which are parsed and de-duplicated
    here, or the stored parsed log table (see :func:`log_records`), which is
    only filtered and projected: on that table the filters reach the Parquet
    scan and no shuffle is needed.

    The ``condition`` must not hold where the fields it names are null.  On raw lines it
    is tested first, and only what it keeps is proved to be a JSON object.
    """
    if is_parsed(lines):
        records = lines.where(F.col("is_json"))
    else:
        records = _parsed(lines)
        if condition is not None:
            records = records.select("*", *_fields("_p")).where(condition).select(*LINE_KEY, "raw", "_p")
        records = (records.where(_is_object(F.col("raw"), F.col(f"_p.{_CORRUPT}").isNotNull()))
                   .select(*LINE_KEY, "raw", F.lit(True).alias("is_json"), *_fields("_p", F.col("raw"))))
    if condition is not None:
        records = records.where(condition)
    if columns is not None:
        computed = columns if isinstance(columns, dict) else {c: F.col(c) for c in columns if c not in LINE_KEY}
        records = records.select(*LINE_KEY, *(column.alias(name) for name, column in computed.items()))
    return records if is_parsed(lines) else distinct_lines(records)
