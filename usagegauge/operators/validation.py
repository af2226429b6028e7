"""Data-quality checks of decoded events.

Errors make an event invalid; warnings never do.  Every check is a column
expression over the event's ``body`` and ``attributes`` map, so validation is
one narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from usagegauge.config import (
    CATEGORICAL_VALUES, DEFAULT_EVENT_PREFIX, NEGATIVE_ALLOWED, NUMERIC_ATTRIBUTES,
    REQUIRED_ATTRIBUTES, body_of)
from usagegauge.functions.numbers import is_nan_text, is_number_text, number_value
from usagegauge.functions.timestamps import is_strict_timestamp

ON_INVALID = ("quarantine", "keep", "fail")


def _empty() -> Column:
    return F.array().cast("array<string>")


class InvalidEventError(ValueError):
    """Raised when ``on_invalid='fail'`` meets an invalid event."""


def _attr(key: str) -> Column:
    return F.col("attributes")[key]


def _has(key: str) -> Column:
    return F.map_contains_key(F.col("attributes"), F.lit(key))


def required_keys(prefix: str = DEFAULT_EVENT_PREFIX) -> Column:
    """The attribute keys the event's exact body requires, in order."""
    expr = None
    for event_type, keys in REQUIRED_ATTRIBUTES.items():
        cond = F.col("body") == F.lit(body_of(event_type, prefix))
        value = F.array(*[F.lit(k) for k in keys])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(_empty())


def missing_attribute_errors(prefix: str = DEFAULT_EVENT_PREFIX) -> Column:
    """``missing_<key>`` for each required key absent from the attributes."""
    keys = required_keys(prefix)
    absent = F.filter(keys, lambda k: ~F.map_contains_key(F.col("attributes"), k))
    return F.transform(absent, lambda k: F.concat(F.lit("missing_"), k))


def numeric_errors() -> Column:
    """``invalid_<key>`` for each numeric key present with a non-number value."""
    return F.array_compact(F.array(*[
        F.when(_has(k) & ~F.coalesce(is_number_text(_attr(k)), F.lit(False)),
               F.lit(f"invalid_{k}"))
        for k in NUMERIC_ATTRIBUTES]))


def numeric_warnings() -> Column:
    """A warning for each numeric key whose value is a number below zero."""
    checks = []
    for k in NUMERIC_ATTRIBUTES:
        if k in NEGATIVE_ALLOWED:
            continue
        v = _attr(k)
        # most values hold no sign, which settles them without the number grammar
        negative = F.contains(v, F.lit("-")) & is_number_text(v) & ~is_nan_text(v) & (number_value(v) < 0)
        checks.append(F.when(_has(k) & F.coalesce(negative, F.lit(False)),
                             F.concat(F.lit(f"Negative value for {k}: "), v)))
    return F.array_compact(F.array(*checks))


def categorical_warnings() -> Column:
    """Warnings for ``decision`` / ``success`` outside their allowed values."""
    checks = []
    for k, allowed in CATEGORICAL_VALUES.items():
        v = _attr(k)
        bad = _has(k) & ~F.coalesce(v.isin(*allowed), F.lit(False))
        checks.append(F.when(bad, F.concat(F.lit(f"Unexpected value for {k}: "),
                                           F.coalesce(v, F.lit("None")))))
    return F.array_compact(F.array(*checks))


def _timestamp_present() -> Column:
    ts = _attr("event.timestamp")
    return ts.isNotNull() & (ts != "")


def timestamp_warnings() -> Column:
    ts = _attr("event.timestamp")
    warn = _timestamp_present() & ~is_strict_timestamp(ts)
    return F.when(warn, F.array(F.concat(F.lit("Non-standard timestamp format: "), ts))
                  ).otherwise(_empty())


def check_required_fields(events: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Per event: ``errors`` = [missing_body] or the missing required keys."""
    errors = F.when(F.col("body").isNull(), F.array(F.lit("missing_body"))
                    ).otherwise(missing_attribute_errors(prefix))
    return events.select("line_id", "item_pos", errors.alias("errors"))


def check_timestamp_format(events: DataFrame) -> DataFrame:
    """Events with a body and a non-empty timestamp: ``raw`` and ``warning``."""
    ts = _attr("event.timestamp")
    return (events.filter(F.col("body").isNotNull() & _timestamp_present())
            .select("line_id", "item_pos", ts.alias("raw"),
                    (~is_strict_timestamp(ts)).alias("warning")))


def check_numeric_fields(events: DataFrame) -> DataFrame:
    """Events with a body: non-number ``errors`` and negative-value ``warnings``."""
    return (events.filter(F.col("body").isNotNull())
            .select("line_id", "item_pos", numeric_errors().alias("errors"),
                    numeric_warnings().alias("warnings")))


def check_categorical_fields(events: DataFrame) -> DataFrame:
    """Events with a body holding decision or success: their ``warnings``."""
    return (events.filter(F.col("body").isNotNull() & (_has("decision") | _has("success")))
            .select("line_id", "item_pos", categorical_warnings().alias("warnings")))


_VALIDATION_COLUMNS: dict = {}


def validation_columns(prefix: str = DEFAULT_EVENT_PREFIX) -> tuple:
    """The ``errors`` and ``warnings`` expressions of an event row.

    They hold a few thousand expression nodes, each one call from Python into
    the JVM, so they are built once per prefix and Spark context and reused:
    column expressions are unresolved and serve any DataFrame.
    """
    key = (prefix, id(SparkContext._active_spark_context))
    if key not in _VALIDATION_COLUMNS:
        no_body = F.col("body").isNull()
        errors = F.when(no_body, F.array(F.lit("missing_body"))).otherwise(
            F.concat(missing_attribute_errors(prefix), numeric_errors()))
        warnings = F.when(no_body, _empty()).otherwise(
            F.concat(timestamp_warnings(), numeric_warnings(), categorical_warnings()))
        _VALIDATION_COLUMNS[key] = (errors, warnings)
    return _VALIDATION_COLUMNS[key]


def with_validation(events: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Adds ``is_valid``, ``errors`` and ``warnings`` to every event row."""
    errors, warnings = validation_columns(prefix)
    return events.withColumns({"errors": errors, "warnings": warnings}).withColumn(
        "is_valid", F.size("errors") == 0)


def enforce(validated: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Events passed on under ``on_invalid``.

    ``quarantine`` passes the valid events; ``keep`` passes all; ``fail``
    raises :class:`InvalidEventError` on the first invalid event (one bounded
    ``first()``), then passes all.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")
    if on_invalid == "keep":
        return validated
    if on_invalid == "fail":
        bad = validated.filter(~F.col("is_valid")).select(
            "line_id", "item_pos", "errors").first()
        if bad is not None:
            raise InvalidEventError(
                f"invalid event at line {bad['line_id']} item {bad['item_pos']}: "
                f"{list(bad['errors'])}")
        return validated
    return validated.filter(F.col("is_valid"))


def quarantined(validated: DataFrame) -> DataFrame:
    """Invalid events with their errors, for the quarantine table."""
    return validated.filter(~F.col("is_valid"))


def validate_events(events: DataFrame, on_invalid: str = "quarantine",
                    prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Every event with ``body, is_valid, errors, warnings``.

    Under ``fail`` the job stops at the first invalid event.
    """
    v = with_validation(events, prefix)
    if on_invalid == "fail":
        enforce(v, "fail")
    elif on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")
    return v.select("line_id", "item_pos", "body", "is_valid", "errors", "warnings")


def validation_summary(validated: DataFrame) -> DataFrame:
    """One row of totals: events, valid, invalid, warnings and validity rate."""
    agg = validated.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
        F.coalesce(F.sum(F.size("warnings")), F.lit(0)).alias("warnings_count"))
    return agg.select(
        F.col("total_records").cast("bigint"),
        F.col("valid_records").cast("bigint"),
        F.col("invalid_records").cast("bigint"),
        F.col("warnings_count").cast("bigint"),
        F.coalesce(F.try_divide(F.col("valid_records").cast("double"),
                                F.col("total_records")), F.lit(0.0)).alias("validity_rate"))


def validation_errors_by_type(validated: DataFrame) -> DataFrame:
    """Count of each error code over all events, most frequent first."""
    return (validated.select(F.explode("errors").alias("error_type"))
            .groupBy("error_type").agg(F.count(F.lit(1)).cast("bigint").alias("error_count"))
            .orderBy(F.desc("error_count"), F.asc("error_type")))
