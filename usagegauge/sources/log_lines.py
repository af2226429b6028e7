"""Decoding of the JSON-lines log export.

Each text line should hold one batch object whose ``logEvents`` array carries
log event items ``{id, timestamp, message}``; each ``message`` is an event,
either as JSON text or as an inline object.  Decoding is two narrow
``from_json`` passes (line, then message), so it runs on executors without a
shuffle and works unchanged on a streaming DataFrame.

Strictness: ``from_json`` stops after the first JSON value and ignores what
follows.  Wrapping the text as ``[text,null]`` makes trailing text a syntax
error, and an array of exactly two elements, the last being our NULL, proves
the text held exactly one value.  The element type is a struct, so a line
whose single value is not an object decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

LOG_LINE_COLUMNS = ["line_id", "file_path", "line_no", "landed_at", "line"]

# Variants keep each JSON value's type: text or an inline object, for instance.
ITEM_TYPE = "struct<id: string, timestamp: bigint, message: variant>"

BATCH_TYPE = T.StructType([
    T.StructField("messageType", T.StringType()),
    T.StructField("logStream", T.StringType()),
    T.StructField("logEvents", T.ArrayType(T.VariantType())),
])

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
EVENT_TYPE = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("attributes", TEXT_MAP),
    T.StructField("scope", TEXT_MAP),
    T.StructField("resource", TEXT_MAP),
])

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Blank: empty or only white space (Unicode white space and separators).
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"


# Follows each parsed text, so that text after its object, even a closing
# bracket, cannot pass for the end.
END_MARK = "_end_of_text"


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Adds column ``name``: the struct of ``text`` when it is exactly one JSON object, else NULL.

    The text is parsed once per row, inside a one-row generator.  Were the
    parse an ordinary projection, the optimizer would copy it into every
    filter that reads the result when it pushes filters down through
    projections, so one row could be parsed hundreds of times; generator
    output is opaque to that rewrite.
    """
    marked = T.StructType([*schema.fields, T.StructField(END_MARK, T.BooleanType())])
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]')),
                          T.ArrayType(marked), JSON_OPTIONS)
    parsed = df.select("*", F.inline(F.array(F.struct(wrapped.alias("_parsed")))))
    w = F.col("_parsed")
    ok = w.isNotNull() & (F.size(w) == 2) & w[1][END_MARK] & w[0].isNotNull()
    return parsed.withColumn(name, F.when(ok, w[0].dropFields(END_MARK))).drop("_parsed")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over the cluster's cores.

    A large input already arrives in many file splits and is left alone (no
    shuffle).  An input with fewer splits than the default parallelism, such
    as one small file with a single row group, is redistributed round-robin
    so decoding does not run in one task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_log_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """The log line table (``line_id, file_path, line_no, landed_at, line``)."""
    return spread(spark.read.parquet(path).select(*LOG_LINE_COLUMNS), min_partitions)


# A number as the value of a key, in a form that parsing would respell (12.50, 1e3, -0).
RESPELLED_NUMBER = r'"\s*:\s*(?:-0|-?[0-9]+[.eE])'
# What stands before the next bare number, strings as a whole, then the number.
NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
INLINE_MESSAGE = r'"message"\s*:\s*\{'


def with_exact_numbers(text: Column, when: Column | bool = True) -> Column:
    """JSON text with its bare numbers in quotes, if parsing would change how one is written."""
    return F.when(F.lit(when) & text.rlike(RESPELLED_NUMBER),
                  F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')).otherwise(text)


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed batch (``batch`` NULL on parse error).

    The elements of ``logEvents`` may be of any type; of a key that an object
    repeats, the last value counts.
    """
    log_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    return with_json_object(log_lines.filter(~line.rlike(BLANK_PATTERN)),
                            with_exact_numbers(line, line.rlike(INLINE_MESSAGE)), BATCH_TYPE, "batch")


def _message_text(message: Column) -> Column:
    # A text message gives its text; an inline object gives its JSON.
    return F.variant_get(message, "$", "string")


def _is_object(message: Column) -> Column:
    # Only an object converts to a struct.
    return F.try_variant_get(message, "$", "struct<probe:int>").isNotNull()


def text_map(parsed: Column) -> Column:
    """A parsed map, empty when absent; of a key that occurs again, only the last value stays."""
    keys = F.map_keys(parsed)
    last = F.transform(F.array_distinct(keys), lambda k: F.struct(
        k, F.element_at(F.filter(F.map_entries(parsed), lambda e: e["key"] == k), -1)["value"]))
    return (F.when(parsed.isNull(), F.create_map().cast(TEXT_MAP))
            .when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(parsed))


def decode_all(parsed_lines: DataFrame) -> DataFrame:
    """Lines and items in one pass, each row tagged by ``kind``.

    ``kind`` is ``event`` (a decoded event with ``body`` and its maps),
    ``message_error`` (an item whose message is not one JSON object),
    ``skipped`` (an item without a message), ``line_error`` (a line that is
    not one JSON object) or ``batch`` (a batch line without items).  Every
    row repeats its line's ``line_no, log_stream, n_items``, and
    ``line_head`` marks exactly one row per line.  ``raw`` holds the
    offending text of error rows.  Decoding every line exactly once lets one
    persisted or staged frame feed events, errors, line scans and counts.
    """
    events_col = F.col("batch.logEvents")
    rows = parsed_lines.select(
        "line_id", "file_path", "line_no", "line", F.col("batch").isNull().alias("_bad_line"),
        F.col("batch.logStream").alias("log_stream"),
        F.when(events_col.isNotNull(), F.size(events_col)).cast("int").alias("n_items"),
        F.posexplode_outer(F.when(F.col("batch").isNotNull(), events_col)).alias("_pos", "_item"))
    rows = rows.withColumn("it", F.try_variant_get("_item", "$", ITEM_TYPE)).drop("_item")
    text = _message_text(F.col("it.message"))
    has_message = F.coalesce(text.isNotNull() & (text != ""), F.lit(False))
    rows = with_json_object(rows.withColumn("_text", F.when(~F.col("_bad_line") & has_message, text)),
                            with_exact_numbers(F.col("_text")), EVENT_TYPE, "event")
    kind = (F.when(F.col("_bad_line"), F.lit("line_error"))
            .when(F.col("_pos").isNull(), F.lit("batch"))
            .when(F.col("_text").isNull(), F.lit("skipped"))
            .when(F.col("event").isNull(), F.lit("message_error"))
            .otherwise(F.lit("event")))
    is_event = F.col("event").isNotNull()
    return rows.select(
        "line_id", F.col("_pos").cast("int").alias("item_pos"), "file_path", "line_no",
        "log_stream", "n_items",
        (F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("line_head"),
        kind.alias("kind"),
        F.when(F.col("_bad_line"), F.col("line"))
         .when(F.col("_text").isNotNull() & ~is_event, F.col("_text")).alias("raw"),
        F.col("it.id").alias("log_event_id"), F.col("it.timestamp").alias("log_ts"),
        _is_object(F.col("it.message")).alias("inline"),
        F.col("event.body").alias("body"),
        F.when(is_event, text_map(F.col("event.attributes"))).alias("attributes"),
        F.when(is_event, text_map(F.col("event.scope"))).alias("scope"),
        F.when(is_event, text_map(F.col("event.resource"))).alias("resource"))


def scan_of(decoded: DataFrame) -> DataFrame:
    """The line scan of a :func:`decode_all` frame."""
    return (decoded.filter(F.col("line_head"))
            .select("line_id", "file_path", "line_no",
                    F.when(F.col("kind") == "line_error", F.lit("parse_error"))
                    .otherwise(F.lit("batch")).alias("status"),
                    "log_stream", "n_items"))


def items_of(decoded: DataFrame) -> DataFrame:
    """Items with a message: decoded events and undecodable messages."""
    return decoded.filter(F.col("kind").isin("event", "message_error"))


def report_of(decoded: DataFrame) -> DataFrame:
    """``batches_parsed, events_parsed, parse_errors`` of a :func:`decode_all` frame.

    One global aggregate: partial counts per partition, one tiny final merge.
    """
    kind = F.col("kind")
    head = F.col("line_head")
    agg = decoded.agg(
        F.count_if(head & (kind != "line_error")).alias("batches_parsed"),
        F.count_if(kind == "event").alias("events_parsed"),
        F.count_if(kind.isin("line_error", "message_error")).alias("parse_errors"))
    return agg.select(*[F.col(c).cast("bigint") for c in agg.columns])


def errors_of(decoded: DataFrame) -> DataFrame:
    """Parse errors of a :func:`decode_all` frame: ``file_path, stage, raw``."""
    return (decoded.filter(F.col("kind").isin("line_error", "message_error"))
            .select("line_id", "item_pos", "file_path",
                    F.when(F.col("kind") == "line_error", F.lit("line"))
                    .otherwise(F.lit("message")).alias("stage"), "raw"))


def decode_log_lines(log_lines: DataFrame) -> DataFrame:
    """The :func:`decode_all` frame of a raw log line table."""
    return decode_all(parse_lines(log_lines))


def events_of(decoded: DataFrame) -> DataFrame:
    """Decoded events: location, log event id, body and the three maps."""
    return (decoded.filter(F.col("kind") == "event")
            .select("line_id", "item_pos", "file_path", "log_event_id", "body",
                    "attributes", "scope", "resource"))


def scan_log_batches(log_lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``status`` batch or parse_error.

    For batches, ``log_stream`` is the collector and ``n_items`` the length of
    ``logEvents`` (NULL when absent or not an array).
    """
    return scan_of(decode_log_lines(log_lines))


def explode_log_events(log_lines: DataFrame) -> DataFrame:
    """One row per log event item with a message."""
    return items_of(decode_log_lines(log_lines)).select(
        "line_id", "item_pos", "log_event_id", "log_ts", "inline")


def decode_messages(log_lines: DataFrame) -> DataFrame:
    """One row per decoded event: ``line_id, item_pos, body`` and the maps."""
    return events_of(decode_log_lines(log_lines)).select(
        "line_id", "item_pos", "body", "attributes", "scope", "resource")


def parse_errors(log_lines: DataFrame) -> DataFrame:
    """Every parse error with ``file_path``, ``stage`` (line or message) and ``raw``."""
    return errors_of(decode_log_lines(log_lines))


def parse_report(log_lines: DataFrame) -> DataFrame:
    """One row: ``batches_parsed, events_parsed, parse_errors``."""
    return report_of(decode_log_lines(log_lines))
